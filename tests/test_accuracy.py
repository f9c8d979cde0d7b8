"""Accuracy tests for sentiment scoring and fuzzy matching against held-out ground truth. All people are fictitious."""

import random
import string
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import numpy as np

from granary.plans.customers.matching import (
    fuzzy_customer_matching,
    with_canonical_country,
)
from granary.plans.reports.feedback import feedback_sentiment_score
from granary.session import small_table
from granary.sinks.output import Output
from tests.support import as_tuples, assert_same_rows, table_rows, write_table


def test_sentiment_separates_held_out_reviews_without_label_leakage(
    spark, data_sets, tmp_path
):
    scored = as_tuples(feedback_sentiment_score(spark, data_sets["sf0.01"]))
    negative, positive = (
        np.array([row[3] for row in scored if row[1:3] == (label, "test")])
        for label in (0, 1)
    )
    assert (np.sign(positive[:, None] - negative).mean() + 1) / 2 >= 0.8

    held_out_ids = {row[0] for row in scored if row[2] == "test"}
    reviews = table_rows(data_sets["sf0.01"], "feedback_docs")
    relabeled = [
        {**row, "rating": Decimal(1)} if row["feedback_id"] in held_out_ids else row
        for row in reviews
    ]
    rescored_df = feedback_sentiment_score(
        spark, write_table(tmp_path, "feedback_docs", relabeled)
    )
    assert_same_rows(
        rescored_df.select("feedback_id", "sentiment_score"),
        [(row[0], row[3]) for row in scored],
    )


def test_sentiment_is_neutral_with_single_class_training_data(spark, tmp_path):
    review = {"rating": Decimal(5), "feedback_date": datetime(2025, 1, 1)}
    reviews = [
        {**review, "feedback_id": text, "comment_text": text} for text in ("fine", " ")
    ]
    scored_df = feedback_sentiment_score(
        spark, write_table(tmp_path, "feedback_docs", reviews)
    )
    assert_same_rows(scored_df, [("fine", 1, "train", 0.5), (" ", 1, "other", None)])


def test_countries_are_normalized_to_most_frequent_spelling(spark):
    spellings = {
        **dict.fromkeys(
            ["Velmaria", " VELMARIA", "Rep. of Velmaria", "VEL", "Old Empire"],
            "Velmaria",
        ),
        **{
            "Velland": "Velland",
            "VE": "VE",
            "UK": "United Kingdom",
            "Rep. of ": None,
            "": None,
            None: None,
        },
    }
    rows = [(spelling, spelling) for spelling in [*spellings, "Velmaria"]]
    accounts_df = small_table(spark, rows, "written string, country string")
    assert (
        dict(as_tuples(with_canonical_country(accounts_df, {"Old Empire": "Velmaria"})))
        == spellings
    )


def generate_accounts(person_id, rng):
    """Generate a clean account and a random sample of duplicates. Each duplicate has either a misspelled last name
    and one matching signal (email, phone or location), or a null last name."""
    name = "".join(rng.sample(string.ascii_lowercase, 9)).title()
    pos = rng.randrange(1, 7)
    clean = {
        "first_name": rng.choice(["Anna", "Ёлка"]),
        "last_name": name,
        "email": f"p{person_id}@mail.test",
        "phone": f"+7000{person_id:07}",
        "age": str(20 + person_id % 3),
        "city": "Kazan",
        "country": "Velmaria",
    }
    placeholders = {
        "email": "none@shop.test",
        "phone": "+7 (000) 000-00-00",
        "city": None,
    }
    typos = [
        name[:pos] + name[pos + 1 :],
        name[:pos] + "q" + name[pos:],
        name[:pos] + "é" + name[pos + 1 :],
        name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
    ]
    match_signals = [
        {"email": clean["email"].upper()},
        {"phone": f"8 000 {person_id:07}"},
        {"city": " KAZAN", "country": "VEL"},
    ]
    rng.shuffle(typos)
    variants = [
        {**clean, **placeholders, **signal, "last_name": typos.pop()}
        for signal in match_signals
    ]
    return [
        clean,
        *rng.sample([*variants, {**clean, "last_name": None}], rng.randrange(5)),
    ]


def test_fuzzy_matching_links_accounts_with_typos_without_false_matches(
    spark, tmp_path
):
    rng = random.Random(1)
    people = [generate_accounts(person_id, rng) for person_id in range(1, 60)]
    same_name = {
        **people[0][0],
        "email": "none@shop.test",
        "phone": "+7 (000) 000-00-00",
        "age": "77",
    }
    relative = {**people[1][0], "first_name": "Boris", "age": "55"}
    people += [[same_name], [{**same_name, "age": "78"}], [relative]]
    labeled = [
        (person_id, account)
        for person_id, accounts in enumerate(people)
        for account in accounts
    ]
    input_dir = write_table(
        tmp_path,
        "customers_text",
        [{**row, "row_id": n} for n, (_, row) in enumerate(labeled)],
    )

    output = Output(spark, str(tmp_path / "out"))
    merged_df = fuzzy_customer_matching(spark, input_dir, output.path)
    predicted_ids = dict(
        as_tuples(output.table("person_accounts").read().select("row_id", "person_id"))
    )
    pairs = list(combinations(range(len(labeled)), 2))
    true_matches = [(a, b) for a, b in pairs if labeled[a][0] == labeled[b][0]]
    assert [
        (a, b) for a, b in pairs if predicted_ids[a] == predicted_ids[b]
    ] == true_matches
    expected = [
        (accounts[0]["last_name"], "Kazan", "Velmaria", len(accounts))
        for accounts in people
    ]
    assert_same_rows(
        merged_df.select("last_name", "city", "country", "accounts"), expected
    )


def test_same_name_with_different_contacts_is_not_merged_and_ambiguous_country_is_kept(
    spark, tmp_path
):
    shared_fields = {
        "first_name": "Anna",
        "last_name": "Lind",
        "age": "30",
        "city": "Kazan",
    }
    countries = [
        "Russia",
        "Россия",
        "Russian Federation",
        "Ukraine",
        "Ukraine",
        "UK",
        "Austria",
        "AUS",
    ]
    rows = [
        {
            **shared_fields,
            "row_id": n,
            "email": f"p{n}@mail.test",
            "phone": f"+7000111223{n}",
            "country": country,
        }
        for n, country in enumerate(countries)
    ]
    people_df = fuzzy_customer_matching(
        spark, write_table(tmp_path, "customers_text", rows)
    )
    expected = ["Russia"] * 3 + [
        "Ukraine",
        "Ukraine",
        "United Kingdom",
        "Austria",
        "AUS",
    ]
    assert_same_rows(people_df.select("person_id", "country"), enumerate(expected))
