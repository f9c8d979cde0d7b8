"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL. Each takes the input directory."""

import csv
import gzip
import io
import json
import re
import statistics
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from granary.statements import load_statement
from tests.support import as_tuples, run_sql, table_rows

PLAIN_NUMBER = r"-?[0-9]+(\.[0-9]+)?"


def _files(input_dir, *areas):
    rows = sorted(
        table_rows(input_dir, "landing_files"), key=lambda row: row["file_path"]
    )
    return [
        (row["file_path"], row["content"])
        for row in rows
        if row["file_path"].split("/")[0] in areas
    ]


def _parse_csv_rows(text, delimiter=","):
    return [
        fields
        for fields in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if fields
    ]


def _records(path, content):
    try:
        text = (gzip.decompress(content) if path.endswith(".gz") else content).decode(
            "utf-8-sig"
        )
    except (UnicodeError, EOFError, OSError, zlib.error):
        return []
    header, *rows = _parse_csv_rows(text, "\t" if path.endswith(".tsv") else ",") or [
        []
    ]
    if len(set(header)) < len(header):
        return []
    valid_rows = [fields for fields in rows if len(fields) == len(header)]
    return [
        {name: field or None for name, field in zip(header, fields, strict=True)}
        for fields in valid_rows
    ]


def _read_all_records(input_dir, *areas):
    return [
        (path, record)
        for path, content in _files(input_dir, *areas)
        for record in _records(path, content)
    ]


def _number(text, pattern=PLAIN_NUMBER):
    return Decimal(text) if re.fullmatch(pattern, text or "") else None


def _parse_integer(text, bits=64, pattern="-?[0-9]+"):
    number = _number(text, pattern)
    is_valid = (
        number is not None
        and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        and number == int(number)
    )
    return int(number) if is_valid else None


def _parse_timestamp(text, layout="%Y-%m-%d %H:%M:%S"):
    try:
        timestamp = datetime.strptime(text or "", layout)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(layout) == text else None


def _day(text, layout="%Y-%m-%d"):
    timestamp = _parse_timestamp(text, layout)
    return timestamp and timestamp.date()


def _parse_file_date(path):
    date_match = re.search("[0-9]{8}", path.split("/")[-1])
    return date_match and _day(date_match.group(), "%Y%m%d")


def _parse_json(text, default=None):
    try:
        return json.loads(
            text.decode("utf-8-sig") if isinstance(text, bytes) else text or ""
        )
    except ValueError:
        return default


def _get_typed_field(value, kind, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) is kind else None


def _parse_json_user(user):
    return {
        "user_id": _get_typed_field(user, int, "id"),
        "full_name": _get_typed_field(user, str, "name"),
        "email": _get_typed_field(user, str, "email"),
        "phone": _get_typed_field(user, str, "phone"),
        "city": _get_typed_field(user, str, "address", "city"),
    }


def _parse_json_file_users(content):
    value = _parse_json(content)
    return [
        _parse_json_user(user)
        for user in (
            [value] if isinstance(value, dict) else _get_typed_field(value, list) or []
        )
    ]


def _read_payloads(input_dir, source):
    rows = [
        row
        for row in table_rows(input_dir, "raw_payloads")
        if row["source_name"] == source
    ]
    return sorted(rows, key=lambda row: row["payload_id"])


def _get_latest_customers(input_dir):
    rows = sorted(
        table_rows(input_dir, "shop_customers"),
        key=lambda row: (row["customer_id"], row["extracted_at"]),
    )
    return list({row["customer_id"]: row for row in rows}.values())


def delivery_files_ingest(input_dir):
    return [
        (
            *(path, _parse_file_date(path)),
            *(
                _parse_integer(record.get(name))
                for name in ("delivery_id", "order_id", "courier_id")
            ),
            *(
                _parse_timestamp(record.get(name))
                for name in ("pickup_time", "delivery_time")
            ),
            *(
                record.get("status"),
                _parse_integer(record.get("delivery_duration_minutes"), 32),
            ),
        )
        for path, record in _read_all_records(input_dir, "deliveries")
        if "delivery_id" in record and "order_id" in record
    ]


def delivery_kpis(input_dir):
    deliveries_by_day = defaultdict(list)
    for *_, pickup_time, _, status, minutes in delivery_files_ingest(input_dir):
        if pickup_time:
            deliveries_by_day[pickup_time.date()].append((status, minutes))
    return [
        (
            *(day, len(rows)),
            statistics.fmean(
                [minutes for _, minutes in rows if minutes is not None] or [0]
            ),
            statistics.fmean(status == "delivered" for status, _ in rows),
        )
        for day, rows in deliveries_by_day.items()
    ]


def csv_landing_audit(input_dir):
    delimiter_names = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
    for path, content in _files(input_dir, "deliveries"):
        if path.endswith((".csv", ".tsv")):
            text = content.decode("utf-8-sig", "replace")
            delimiter = max(
                delimiter_names, key=text.lstrip("\r\n").split("\n")[0].count
            )
            header, *rows = _parse_csv_rows(text, delimiter) or [[]]
            missing = ",".join(
                sorted({"delivery_id", "order_id", "status"} - set(header))
            )
            duplicates = ",".join(
                sorted(name for name, count in Counter(header).items() if count > 1)
            )
            stats = (
                len(rows),
                sum(len(fields) != len(header) for fields in rows),
                not rows,
            )
            yield path, delimiter_names[delimiter], len(
                header
            ), missing, duplicates, not (missing or duplicates), *stats


def csv_glob_union(input_dir):
    columns = "user_id email full_name phone city transaction_id customer_name product_name quantity price sale_date"
    records = _read_all_records(input_dir, "users", "sales")
    return [
        (path, *map(record.get, [*columns.split(), "payment_method"]))
        for path, record in records
    ]


def legacy_csv_scan(input_dir):
    for path, content in _files(input_dir, "legacy"):
        text = (
            ""
            if b"\x98" in content
            else "".join(content.decode("windows-1251").split("\n", 2)[2:])
        )
        for key, name, _, price, stock, available in (
            fields for fields in _parse_csv_rows(text, ";") if len(fields) == 6
        ):
            amount = _number(price)
            amount = (
                amount
                if amount is None
                else amount.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(99))
            )
            yield (
                *(path, _parse_integer(key, 64, PLAIN_NUMBER), name or None),
                None if amount is None or abs(amount) >= 10**16 else amount,
                _parse_integer(stock, 32, PLAIN_NUMBER),
                {"true": True, "1": True, "false": False, "0": False}.get(
                    available.lower()
                ),
            )


def sales_files_since_bookmark(input_dir):
    for path, record in _read_all_records(input_dir, "sales"):
        date_cols = [
            name
            for name in ("sale_date", "timestamp", "date", "created_at", "updated_at")
            if name in record
        ]
        record_date = _day(record[date_cols[0]]) if date_cols else None
        if not date_cols or (record_date and record_date > date(2025, 1, 1)):
            yield path, record.get("transaction_id"), (
                date_cols[0] if date_cols else None
            ), record_date


def json_files_scan(input_dir):
    for path, content in _files(input_dir, "exports"):
        yield from (
            (path, index, *user.values())
            for index, user in enumerate(_parse_json_file_users(content), 1)
        )


def zip_member_scan(input_dir):
    for path, content in _files(input_dir, "archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            name = (
                "users.csv"
                if "users.csv" in archive.namelist()
                else archive.namelist()[0]
            )
            data = archive.read(name)
        except (zipfile.BadZipFile, IndexError):
            continue
        users = {"csv": _records(name, data), "json": _parse_json_file_users(data)}.get(
            name.rpartition(".")[2], []
        )
        for user in users:
            yield path, name, _parse_integer(str(user.get("user_id"))), user.get(
                "email"
            ), user.get("full_name")


def landing_file_manifest(input_dir):
    ranks = Counter()
    sorted_files = sorted(
        table_rows(input_dir, "landing_files"), key=lambda row: row["file_path"]
    )
    for row in sorted(sorted_files, key=lambda row: row["modified_at"], reverse=True):
        path, content = row["file_path"], row["content"]
        area = path.split("/")[0] if "/" in path else ""
        ranks[area] += 1
        line_count = (
            max(len(io.BytesIO(content).readlines()) - 1, 0)
            if path.endswith((".csv", ".tsv"))
            else None
        )
        yield path, area, path.split("/")[-1], _parse_file_date(path), len(
            content
        ), row["modified_at"], line_count, ranks[area]


def clean_sales(input_dir):
    deduplicated = {}
    for _, record in _read_all_records(input_dir, "sales"):
        deduplicated.setdefault(record.get("transaction_id"), record)
    prices = {key: _number(record.get("price")) for key, record in deduplicated.items()}
    median = statistics.median(
        [float(price) for price in prices.values() if price is not None] or [0]
    )
    for key, record in deduplicated.items():
        price, sale_date = median if prices[key] is None else float(prices[key]), _day(
            record.get("sale_date")
        )
        if sale_date and price >= 0.01:
            quantity = _parse_integer(record.get("quantity"), 32)
            product = record.get("product_name")
            total = None if quantity is None else price * quantity
            thresholds = {"large": 500, "medium": 100, "small": 0}
            yield (
                *(
                    key,
                    (record.get("customer_name") or "Guest").strip(),
                    product and product.lower(),
                ),
                *(quantity, price, sale_date, total, sale_date.month),
                next(
                    (
                        size
                        for size, minimum in thresholds.items()
                        if total is not None and total >= minimum
                    ),
                    None,
                ),
                bool(re.fullmatch(r"[\w.-]+@[\w.-]+\.\w+", record.get("email") or "")),
                sale_date <= date(2025, 7, 1),
            )


def _group_records_by_email(input_dir):
    pages = [_parse_json(row["body"]) for row in _read_payloads(input_dir, "users")]
    api_users = [
        user
        for page in pages
        for user in _get_typed_field(page, list)
        or _get_typed_field(page, list, "data")
        or []
    ]
    sources = {
        "postgres": [
            {
                **row,
                "user_id": row["customer_id"],
                "full_name": f"{row['first_name']} {row['last_name']}",
            }
            for row in _get_latest_customers(input_dir)
        ],
        "api": map(_parse_json_user, api_users),
        "csv": [
            {**row, "user_id": _parse_integer(row.get("user_id"))}
            for _, row in _read_all_records(input_dir, "users")
        ],
    }
    records_by_email = defaultdict(list)
    for source, users in sources.items():
        for user in users:
            if user.get("email"):
                records_by_email[user["email"]].append({**user, "source": source})
    return records_by_email


def user_catalog_merge(input_dir):
    deduplicated = (
        (email, records[0])
        for email, records in _group_records_by_email(input_dir).items()
    )
    return [
        (email, user["user_id"], user.get("full_name") or None, user["source"])
        for email, user in deduplicated
    ]


def user_catalog_fill_gaps(input_dir):
    for email, records in _group_records_by_email(input_dir).items():
        non_empty = [
            [user[name] for user in records if user.get(name)]
            for name in ("full_name", "phone", "city")
        ]
        yield email, *(values[0] if values else None for values in non_empty), len(
            {user["source"] for user in records}
        )


def user_catalog_statistics(input_dir):
    users = user_catalog_merge(input_dir)
    domain_counts = Counter(email.split("@")[1] for email, *_ in users if "@" in email)
    top_domains = sorted(domain_counts.items(), key=lambda item: (-item[1], item[0]))[
        :5
    ]
    source_counts = Counter(source for *_, source in users).items()
    yield "total", "all", len(users)
    yield from (("source", *row) for row in source_counts)
    yield from (("domain", *row) for row in top_domains)


def multi_source_extract(input_dir):
    bodies = [
        _parse_json(row["body"], default=[])
        for row in _read_payloads(input_dir, "posts")
    ]
    contents = [
        body.get("data", body) if isinstance(body, dict) else body for body in bodies
    ]
    posts = [
        post
        for content in contents
        for post in (content if isinstance(content, list) else [content])
    ]
    sources = {
        "postgres": [
            {**row, "user_id": row["customer_id"]}
            for row in _get_latest_customers(input_dir)
        ],
        "mongodb": table_rows(input_dir, "web_events"),
        "http_api": [
            {"user_id": _get_typed_field(post, int, "userId")} for post in posts
        ],
        "ftp": [record for _, record in _read_all_records(input_dir, "sales")],
        "csv_files": [record for _, record in _read_all_records(input_dir, "users")],
    }
    for source, rows in {
        **sources,
        "total": [row for rows in sources.values() for row in rows],
    }.items():
        non_null_counts = (
            sum(row.get(name) is not None for row in rows)
            for name in ("user_id", "email")
        )
        yield source, "success" if rows else "no_data", len(rows), *non_null_counts


def _leaves(path, value):
    wrappers = {
        "id": ["$oid"],
        "date": ["$date"],
        "decimal": ["$numberDecimal"],
        "binary": ["$binary", "base64"],
    }
    for value_type, field_path in wrappers.items():
        if (text := _get_typed_field(value, str, *field_path)) is not None and len(
            value
        ) == 1:
            return [(path, value_type, text, None)]
    match value:
        case dict():
            return [
                leaf
                for name, child in value.items()
                for leaf in _leaves(f"{path}.{name}", child)
            ]
        case list():
            return [
                leaf
                for index, child in enumerate(value)
                for leaf in _leaves(f"{path}[{index}]", child)
            ]
        case str():
            return [(path, "string", value, None)]
        case bool():
            return [(path, "boolean", str(value).lower(), None)]
        case None:
            return [(path, "null", None, None)]
    return [(path, "number", None, float(value))]


def payment_document_flatten(input_dir):
    for row in _read_payloads(input_dir, "payments"):
        for name, value in (
            _get_typed_field(_parse_json(row["body"]), dict) or {}
        ).items():
            yield from ((row["payload_id"], *leaf) for leaf in _leaves(name, value))


def database_customers_export(input_dir):
    rows = [
        row
        for row in table_rows(input_dir, "shop_customers")
        if row["customer_segment"] in ("Regular", "VIP")
    ]
    string_cols = ("email", "first_name", "last_name")
    return [
        (
            row["customer_id"],
            *(row[name] or None for name in string_cols),
            row["extracted_at"],
        )
        for row in rows
    ]


def feedback_export_round_trip(input_dir):
    for row in table_rows(input_dir, "feedback_docs"):
        for file_format, comment in {
            "json": row["comment_text"],
            "csv": row["comment_text"] or None,
        }.items():
            common_fields = row["feedback_id"], row["customer_id"], row["rating"]
            yield file_format, *common_fields, comment, row["feedback_date"], row[
                "verified_purchase"
            ]


def daily_kpi_board(input_dir):
    def query_metrics(name, num_metrics):
        return {
            day: metrics[:num_metrics]
            for day, *metrics in as_tuples(run_sql(input_dir, load_statement(name)))
        }

    metric_groups = [
        (query_metrics("daily_business_analytics", 10), [0] * 10),
        (query_metrics("new_vs_returning_customers", 2), [0, 0]),
        (query_metrics("daily_product_kpis", 3), [0, None, None]),
        (query_metrics("web_conversion_kpis", 4), [0, 0, 0, 0.0]),
        ({day: metrics for day, *metrics in delivery_kpis(input_dir)}, [0, 0.0, 0.0]),
    ]
    for day in {day for group, _ in metric_groups for day in group}:
        yield day, *(
            metric
            for group, default in metric_groups
            for metric in group.get(day, default)
        )


def recent_user_files(input_dir):
    modified = {
        row["file_path"]: row["modified_at"]
        for row in table_rows(input_dir, "landing_files")
    }
    latest = {}
    for path, record in sorted(
        _read_all_records(input_dir, "users"), key=lambda item: modified[item[0]]
    ):
        if (user_id := _parse_integer(record.get("user_id"))) is not None and modified[
            path
        ] >= datetime(2024, 7, 1):
            latest[user_id] = (
                user_id,
                *map(record.get, ("email", "full_name", "phone", "city")),
                path,
                modified[path],
            )
    return latest.values()


def api_parallel_fetch(input_dir):
    responses = defaultdict(list)
    for row in sorted(
        table_rows(input_dir, "api_replies"), key=lambda row: row["reply_id"]
    ):
        responses[row["request_id"], row["page_no"]].append(
            (row["reply_id"], row["status_code"], row["body"])
        )

    def fetch_page(request_id, page_no):
        for attempt, (reply_id, status, body) in enumerate(
            [*responses[request_id, page_no], *[(None,) * 3] * 3][:3], 1
        ):
            if status is None or status == 429 or 500 <= status <= 599:
                continue
            if 400 <= status <= 499:
                return attempt, reply_id, status, "refused", None
            try:
                content = json.loads(body or "")
            except ValueError:
                return attempt, reply_id, status, "invalid_body", None
            content = (
                content.get("data", content) if isinstance(content, dict) else content
            )
            return (
                attempt,
                reply_id,
                status,
                "landed",
                len(content) if isinstance(content, list) else 1,
            )
        return 3, reply_id, status, "exhausted", None

    for request_id in {request_id for request_id, _ in responses}:
        page_no, record_count = 0, 100
        while (record_count or 0) >= 100:
            page_no += 1
            *page_result, record_count = fetch_page(request_id, page_no)
            yield request_id, page_no, *page_result, record_count


def user_file_intake(input_dir):
    def is_valid(email):
        return bool(re.fullmatch(r"[\w.-]+@[\w.-]+\.\w+", email))

    for path, content in _files(input_dir, "users"):
        try:
            header, *rows = _parse_csv_rows(content.decode("utf-8-sig")) or [[]]
        except UnicodeError:
            header, rows = [], []
        has_valid_header = len(set(header)) == len(header) and {
            "user_id",
            "email",
            "full_name",
        } <= set(header)
        rows = rows if has_valid_header else []
        records = [
            dict(zip(header, fields, strict=True))
            for fields in rows
            if len(fields) == len(header)
        ]
        ids, count = Counter(record["user_id"] for record in records), len(records)
        emails = [
            row["email"]
            for row in records
            if row["user_id"] and row["full_name"] and ids[row["user_id"]] == 1
        ]
        clean = sum(map(is_valid, emails))
        fixed = sum(
            not is_valid(email) and is_valid(email.strip().lower()) for email in emails
        )
        completeness = sum(
            bool(cell) for row in records for cell in row.values()
        ) / max(len(header), 1)
        valid_email_count = sum(is_valid(row["email"]) for row in records)
        score = (0.4 * completeness + 0.3 * len(ids) + 0.3 * valid_email_count) / max(
            count, 1
        )
        status = "PASSED" if 5 * clean > 4 * count else "FAILED"
        yield path, has_valid_header, count, len(
            rows
        ) - count, clean, fixed, count - clean - fixed, score, status


def _is_json_prefix(text):
    try:
        json.loads(text)
    except json.JSONDecodeError as error:
        return error.pos == len(text) and (
            _is_json_prefix(text + "]") or _is_json_prefix(text + "}")
        )
    return True


def starts_json(text):
    """Return whether the text parses as JSON once its last token, last member and open containers are completed."""
    token_suffixes = (
        "",
        '"',
        'n"',
        '0000"',
        "rue",
        "ue",
        "e",
        "alse",
        "lse",
        "se",
        "ull",
        "ll",
        "l",
    )
    return any(
        _is_json_prefix(text + suffix + rest)
        for suffix in token_suffixes
        for rest in ("", "1", ":1", '"a":1')
    )


def _diagnose_payload(body):
    if body is None:
        return "missing_text", None
    try:
        json.loads(body, parse_constant=int)
    except ValueError:
        prefix = body.lstrip(" \t\n\r")[:1]
        return "invalid_json", {"": "blank", "<": "markup"}.get(
            prefix, "cut_off" if starts_json(body) else "malformed"
        )
    return None


def payload_quarantine(input_dir):
    payloads = table_rows(input_dir, "raw_payloads")
    valid_ids = defaultdict(list)
    page_keys = [
        (row["request_id"], row["source_name"], row["page_no"], row["page_cursor"])
        for row in payloads
    ]
    for row, key in zip(payloads, page_keys, strict=True):
        if row["request_id"] is not None and not _diagnose_payload(row["body"]):
            valid_ids[key].append(row["payload_id"])
    for row, key in zip(payloads, page_keys, strict=True):
        if diagnosis := _diagnose_payload(row["body"]):
            yield row["payload_id"], row[
                "extraction_date"
            ].date(), *key, *diagnosis, max(valid_ids[key], default=None)
