"""Entity resolution for customer accounts.

To avoid pairwise comparisons, each account gets *match keys*. Accounts that share a key are linked by edges and
clustered into connected components. Even a placeholder shared by a third of all rows adds only one edge per row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from granary.functions.columns import any_of, as_rows, is_true
from granary.functions.parsing import MIXED_DATE_FORMATS, parse_date, parse_whole
from granary.functions.rules import all_not_null, in_range, matches, valid_email
from granary.functions.text import (
    empty_to_null,
    normalize_text,
    national_number,
    strip,
    title_case,
)
from granary.jobs import job
from granary.operators.combine import first_non_null
from granary.operators.graph import connected_components, build_edges_from_shared_keys
from granary.operators.groups import with_group_aggregates
from granary.operators.joins import lookup
from granary.plans.conventions import COUNTRY_ALIASES, COUNTRY_CODE, VALID_AGE_RANGE
from granary.session import checkpoint_table, repartition_for_parallelism
from granary.sinks.output import Output
from granary.sources.tables import read_table

NAME_AND_PHONE = ("first_name", "last_name", "phone")
CONTACTS = ("email", "phone")
CONTACT_FIELDS = ("country", "city", "age")

# Field sets that confirm a fuzzy name match, and field sets that are sufficient when part of the name is missing.
FUZZY_MATCH_FIELD_SETS = (("email",), ("phone",), CONTACT_FIELDS)
EXACT_MATCH_FIELD_SETS = (
    ("email", "first_name"),
    ("phone", "first_name"),
    ("email", "last_name", "age"),
    ("phone", "last_name", "age"),
    ("email", "phone", "age"),
)

# Placeholders entered when the real contact details are unknown. They do not identify a person.
PLACEHOLDER_EMAIL = r"(none|null|unknown|test|no[._-]?(e?mail|reply))@.*"
PLACEHOLDER_PHONE = r"([0-9])\1*"

# Official prefixes of country names, such as "Republic of".
COUNTRY_PREFIX_PATTERN = (
    r"(?U)^(the\s+)?(rep\.?|republic|kingdom|state)\s+of(\s+|$)|^республика\s+"
)

MERGED_FIELDS = ("first_name", "last_name", "email", "phone", "age", "city", "country")


def _match_keys(field_sets: Sequence[Sequence[str]]) -> Column:
    """Build one match key per field set. Keys match only if all fields are equal; any null field gives a null key."""
    keys = [
        when(
            all_not_null(*fields),
            array(lit(str(index)), *(col(name).cast("string") for name in fields)),
        )
        for index, fields in enumerate(field_sets)
    ]
    return array(*keys)


def _exact_match_edges(
    accounts: DataFrame, field_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Build edges between accounts that match on every field of at least one field set."""
    account_keys = accounts.select(
        "row_id", explode(_match_keys(field_sets)).alias("key")
    )
    return build_edges_from_shared_keys(account_keys, "row_id", ["key"])


def _normalize_contacts(accounts: DataFrame) -> DataFrame:
    names = {
        name: empty_to_null(normalize_text(name))
        for name in ("first_name", "last_name")
    }
    email = normalize_text("email")
    contacts = {
        "email": when(valid_email(email), email),
        "phone": national_number("phone"),
    }
    return accounts.withColumns({**names, **contacts})


@job
def near_duplicate_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts with the same name and phone, ignoring case, surrounding whitespace and phone formatting.

    ``master_row_id`` identifies the first row of each group, into which the others can be merged.
    """
    accounts = _normalize_contacts(
        repartition_for_parallelism(read_table(spark, input_dir, "customers_text"))
    )
    aggregates = {"master_row_id": F.min("row_id"), "group_size": count("*")}
    candidates = accounts.filter(all_not_null(*NAME_AND_PHONE))
    grouped = with_group_aggregates(
        candidates, NAME_AND_PHONE, aggregates, spread_by=["row_id"], min_rows=2
    )
    return grouped.filter(all_not_null("group_size")).select(
        "row_id", "customer_id", *aggregates
    )


@job
def customer_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or a shared name and phone."""
    accounts = _normalize_contacts(
        repartition_for_parallelism(read_table(spark, input_dir, "customers_text"))
    )
    edges = _exact_match_edges(accounts, [("email",), NAME_AND_PHONE])
    return connected_components(accounts.select("row_id"), "row_id", edges)


def with_canonical_country(
    accounts: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Standardize each country to its most frequent spelling in the table.

    Case, surrounding whitespace and prefixes such as "Rep. of" are ignored. ``aliases`` maps aliases to country
    names, extending the built-in codes and alternative names. Names are never inferred by prefix matching.
    """
    country_by_alias = {
        alias.lower(): country
        for country, names in COUNTRY_ALIASES.items()
        for alias in names
    }
    country_by_alias |= {alias.lower(): country for alias, country in aliases.items()}
    alias_map = map_from_arrays(
        lit(list(country_by_alias)), lit(list(country_by_alias.values()))
    )

    def normalize_country(country: Column) -> Column:
        return empty_to_null(
            regexp_replace(normalize_text(country), COUNTRY_PREFIX_PATTERN, "")
        )

    counts = checkpoint_table(accounts.groupBy("country").count())
    spellings = counts.withColumn(
        "spelling",
        coalesce(alias_map[normalize_country(col("country"))], strip("country")),
    )
    spellings = spellings.withColumn("name", normalize_country(col("spelling")))
    most_frequent = F.min(struct(-col("count"), "spelling"))["spelling"]
    canonical = spellings.groupBy("name").agg(most_frequent.alias("canonical"))
    mapping = lookup(spellings, canonical, ["name"]).select("country", "canonical")
    return (
        lookup(accounts, mapping, ["country"])
        .withColumn("country", col("canonical"))
        .drop("canonical")
    )


def _normalize_accounts(
    raw_accounts: DataFrame, country_aliases: Mapping[str, str]
) -> DataFrame:
    age = parse_whole(strip("age"), "int")
    return _normalize_contacts(
        with_canonical_country(raw_accounts, country_aliases)
    ).select(
        "row_id",
        empty_to_null(strip("customer_id")).alias("customer_id"),
        "first_name",
        "last_name",
        when(~matches("email", PLACEHOLDER_EMAIL), col("email")).alias("email"),
        when(~matches("phone", PLACEHOLDER_PHONE), col("phone")).alias("phone"),
        when(in_range(age, *VALID_AGE_RANGE), age).alias("age"),
        empty_to_null(normalize_text("city")).alias("city"),
        "country",
        parse_date(strip("registration_date"), MIXED_DATE_FORMATS).alias(
            "registration_date"
        ),
    )


def _deletion_variant_hashes(text: Column) -> Column:
    """Hash the string and each of its single-character deletion variants.

    Two strings share a variant if they differ by one deletion, insertion, substitution or adjacent transposition.
    """
    return array_distinct(
        transform(
            sequence(lit(0), length(text)),
            lambda prefix_length: xxhash64(
                concat(left(text, prefix_length), substr(text, prefix_length + 2))
            ),
        )
    )


def _fuzzy_match_edges(accounts: DataFrame) -> DataFrame:
    """Build edges between accounts that share a blocking key and whose names differ by at most one typo.

    Different people can share a name, location and age, so that key only applies when no contact details conflict.
    """
    blocking_keys = _match_keys(FUZZY_MATCH_FIELD_SETS)
    full_name = concat_ws(" ", "first_name", "last_name").alias("name")
    named_accounts = accounts.filter(all_not_null("first_name", "last_name"))
    account_keys = named_accounts.select(
        "row_id", full_name, *CONTACTS, posexplode(blocking_keys).alias("kind", "clue")
    ).filter(all_not_null("clue"))
    # Only keys shared by multiple accounts can match. Identify each by its type and lowest row ID instead of its value.
    blocks = with_group_aggregates(
        account_keys, ["clue"], {"holder": F.min("row_id")}, ["row_id"], min_rows=2
    )
    variants = blocks.filter(all_not_null("holder")).withColumn(
        "variant", explode(_deletion_variant_hashes(col("name")))
    )
    group_keys = ["kind", "holder", "variant"]
    has_contact_conflict = any_of(
        is_true(F.min(contact) != F.max(contact)) for contact in CONTACTS
    )
    groups = variants.groupBy(group_keys).agg(
        F.min("row_id").alias("a"),
        has_contact_conflict.alias("is_disputed"),
        count("*").alias("size"),
    )
    is_ambiguous = col("is_disputed") & (
        col("kind") == FUZZY_MATCH_FIELD_SETS.index(CONTACT_FIELDS)
    )
    matched_groups = groups.filter((col("size") > 1) & ~is_ambiguous)
    return lookup(variants, matched_groups, group_keys, "inner").select(
        "a", col("row_id").alias("b")
    )


def _build_golden_records(accounts: DataFrame) -> DataFrame:
    """Build one record per ``person_id`` from each field's most frequent value, breaking ties by lowest ``row_id``."""
    unpivoted_fields = as_rows(
        {"field": name, "value": col(name).cast("string")} for name in MERGED_FIELDS
    )
    value_counts = (
        accounts.select("person_id", "row_id", unpivoted_fields)
        .filter(all_not_null("value"))
        .groupBy("person_id", "field", "value")
        .agg(struct(-count("*"), F.min("row_id"), "value").alias("standing"))
    )
    most_frequent_values = value_counts.groupBy("person_id").agg(
        *(
            F.min(when(col("field") == name, col("standing")))["value"].alias(name)
            for name in MERGED_FIELDS
        )
    )
    people = accounts.groupBy("person_id").agg(
        first_non_null("customer_id", ["row_id"]).alias("customer_id"),
        count("*").alias("accounts"),
        F.min("registration_date").alias("first_registered"),
    )
    formatted_columns = {
        **{name: title_case(name) for name in ("first_name", "last_name", "city")},
        "phone": concat(lit(f"+{COUNTRY_CODE}"), "phone"),
        "age": col("age").cast("int"),
    }
    return people.join(most_frequent_values, "person_id", "left").withColumns(
        formatted_columns
    )


@job
def fuzzy_customer_matching(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    country_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge each person's accounts into a golden record, allowing for name typos and country aliases.

    Two accounts match if their names differ by at most one typo and they share an email, a phone, or the same
    country, city and age with no conflicting email or phone. If part of a name is missing, an email or phone must
    match along with the first name, or with the age and one other field. Placeholder emails and phones are ignored.
    Writes the merged records to ``people`` and every input row with its ``person_id`` to ``person_accounts``.
    """
    raw_accounts = repartition_for_parallelism(
        read_table(spark, input_dir, "customers_text")
    )
    accounts = checkpoint_table(
        _normalize_accounts(raw_accounts, country_aliases or {})
    )
    edges = _fuzzy_match_edges(accounts).union(
        _exact_match_edges(accounts, EXACT_MATCH_FIELD_SETS)
    )
    clustered = connected_components(accounts, "row_id", edges).withColumnRenamed(
        "cluster_id", "person_id"
    )
    output = Output(spark, output_dir)
    return output.save(
        "people",
        _build_golden_records(
            output.save("person_accounts", clustered.drop("cluster_size"))
        ),
    )
