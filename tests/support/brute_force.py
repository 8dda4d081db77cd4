"""Brute-force reference implementations of the queries that cannot be expressed in SQL.

Each one takes the input tables as lists of rows and is named after the query it verifies.
"""

import hashlib
import itertools
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter
from types import SimpleNamespace

from tests.support import formats

NOW = datetime(2026, 3, 16, 12)
LAST_WEEK = date(2026, 3, 8)
AMOUNT = "ordered_product_sales_amount"
ATTRIBUTES = (
    "parent_asin",
    "title",
    "brand",
    "product_type",
    "color",
    "item_size",
    "variation_theme",
)
# Placeholder for a new product's surrogate key, whose actual value is unspecified.
NEW_ID = -1

arrival_order = itemgetter("landed_at", "file_id", "row_pos")
storage_order = itemgetter("modified_at", "s3_key", "row_pos")
staging_order = itemgetter("loaded_at", "report_id", "id")
fetch_order = itemgetter("fetched_at", "response_id")
report_key = itemgetter("report_id", "marketplace", "child_asin")
week_key = itemgetter("marketplace", "start_date", "child_asin")
snapshot_key = itemgetter("snapshot_date", "marketplace", "sku")
sku_key = itemgetter("marketplace", "sku")
product_key = itemgetter("marketplace", "asin")
sales_product_key = itemgetter("marketplace", "child_asin")
job_key = itemgetter("marketplace", "report_id", "document_id")
marketplace = itemgetter("marketplace")


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def last_by_key(rows, key, order=None) -> dict:
    return {key(row): row for row in (sorted(rows, key=order) if order else rows)}


def first_by_key(rows, key, order, existing_rows=()) -> list:
    existing_keys = set(map(key, existing_rows))
    return [
        min(group, key=order)
        for value, group in group_by_key(rows, key).items()
        if value not in existing_keys
    ]


def total(rows, column, default=None):
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) if values else default


def filled(rows, column) -> int:
    return sum(row[column] is not None for row in rows)


def changed(t, **tables) -> SimpleNamespace:
    return SimpleNamespace(**(vars(t) | tables))


def filter_configured_marketplaces(t, rows) -> list:
    configured = set(map(marketplace, t.marketplaces))
    return [row for row in rows if row["marketplace"] in configured]


def landed(t, *feeds) -> list:
    files = []
    for f in t.report_files:
        feed = f["feed"]
        marketplace_code = f["marketplace"]
        day = f["report_date"]
        if feed not in feeds:
            continue
        filename = f"{feed}_{marketplace_code}_{f['report_id']}.tsv"
        if feed == "sales":
            suffix = ".gz" if f["payload"][:2] == b"\x1f\x8b" else ""
            filename = f"amazon_sales_traffic_{marketplace_code}_{day}_{day + timedelta(6)}.json{suffix}"
        lineage = {
            "s3_key": f"{formats.FEED_PREFIXES[feed]}{marketplace_code}/{day:%Y/%m/%d}/{filename}",
            "file_checksum": hashlib.sha256(f["payload"]).hexdigest(),
            "report_document_id": f["document_id"],
            "loaded_at": NOW,
        }
        files.append(
            f
            | lineage
            | {"start_date": day, "end_date": day + timedelta(6), "snapshot_date": day}
        )
    return files


def flatten_file_rows(files) -> list:
    return [file | row for file in files for row in file["rows"]]


# Sales


def quarantine_bad_files(t):
    for file in landed(t, "sales"):
        reason, rows = formats.parse_sales_report(file["payload"])
        yield file | {
            "reason": reason,
            "ok": not reason,
            "rows": rows,
            "rows_parsed": None if reason else len(rows),
        }


def scan_sales_reports(t):
    for file in quarantine_bad_files(t):
        asin_count = len({row["child_asin"] for row in file["rows"]} - {None})
        yield file | {
            "is_gzip": file["s3_key"].endswith(".gz"),
            "asins": asin_count if file["ok"] else None,
        }


def flatten_sales_traffic(t):
    return flatten_file_rows(quarantine_bad_files(t))


def attach_lineage(t):
    return flatten_sales_traffic(t)


def incremental_sales_ingest(t):
    return first_by_key(flatten_sales_traffic(t), report_key, arrival_order)


def stage_sales_by_week(t):
    return first_by_key(flatten_sales_traffic(t), week_key, arrival_order, t.stg_sales)


def get_new_staged_rows(t, files) -> list:
    return first_by_key(
        flatten_file_rows(files), report_key, arrival_order, t.stg_sales
    )


def stage_sales_by_report(t):
    files = [file for file in quarantine_bad_files(t) if file["ok"]]
    inserted = group_by_key(get_new_staged_rows(t, files), itemgetter("file_id"))
    for file in files:
        rows = inserted[file["file_id"]]
        yield file | {
            "rows_inserted": len(rows),
            "duplicates_skipped": file["rows_parsed"] - len(rows),
            "units_inserted": total(rows, "units_ordered", 0),
            "revenue_inserted": total(rows, AMOUNT, 0),
        }


def get_last_week_files(t):
    job_type = ("amazon_sp_api", "GET_SALES_AND_TRAFFIC_REPORT")
    events = [
        event
        for event in t.job_events
        if (event["source_system"], event["report_type"]) == job_type
    ]
    jobs = group_by_key(sorted(events, key=itemgetter("seq")), job_key)
    for file in quarantine_bad_files(t):
        job = jobs[job_key(file)]
        errors = [None] + [
            event["error_message"]
            for event in job
            if event["error_message"] is not None
        ]
        if file["report_date"] == LAST_WEEK:
            yield file | {
                "done": bool(job) and job[-1]["request_status"] == "completed",
                "error_message": errors[-1],
            }


def get_pending_files(t) -> list:
    return [
        file
        for file in filter_configured_marketplaces(t, get_last_week_files(t))
        if not file["done"]
    ]


def ingest_sales(t):
    return get_new_staged_rows(t, get_pending_files(t))


def ingest_sales_dry_run(t):
    for file in last_by_key(
        get_pending_files(t), job_key, itemgetter("landed_at", "file_id")
    ).values():
        yield file | {
            "request_status": "downloaded",
            "downloaded_at": file["landed_at"],
        }


def rerun_sales_marketplace(t):
    files = [file for file in get_last_week_files(t) if file["marketplace"] == "CA"]
    inserted = Counter(
        row["file_id"]
        for row in get_new_staged_rows(t, [file for file in files if not file["done"]])
    )
    for file in files:
        yield file | {
            "outcome": (
                "skipped" if file["done"] else "loaded" if file["ok"] else "failed"
            ),
            "rows_parsed": 0 if file["done"] else len(file["rows"]),
            "rows_inserted": inserted[file["file_id"]],
        }


def backfill_sales(t):
    period_key = itemgetter("marketplace", "start_date", "end_date")
    sundays = [date(2025, 1, 5) + timedelta(weeks=n) for n in range(62)]
    calendar = [
        m | {"start_date": day, "end_date": day + timedelta(6)}
        for m in t.marketplaces
        for day in sundays
    ]
    missing = set(map(period_key, calendar)) - set(map(period_key, t.stg_sales))
    backfill_files = [
        file for file in quarantine_bad_files(t) if period_key(file) in missing
    ]
    files = group_by_key(backfill_files, period_key)
    inserted = group_by_key(get_new_staged_rows(t, backfill_files), period_key)
    for week in calendar:
        valid_flags = [file["ok"] for file in files[period_key(week)]]
        rows = inserted[period_key(week)]
        outcome = (
            "loaded" if any(valid_flags) else "failed" if valid_flags else "no_file"
        )
        yield week | {
            "outcome": outcome if period_key(week) in missing else "skipped",
            "rows_inserted": len(rows),
            "units": total(rows, "units_ordered", 0),
            "revenue": total(rows, AMOUNT, 0),
        }


def aggregate_sales_totals(rows) -> dict:
    return {
        "marketplace": rows[0]["marketplace"],
        "earliest_week": min(row["start_date"] for row in rows),
        "latest_week": max(row["start_date"] for row in rows),
        "total_rows": len(rows),
        "total_units": total(rows, "units_ordered"),
        "total_revenue": total(rows, AMOUNT),
        "rows_with_product": filled(rows, "product_id"),
        "rows_with_sku": filled(rows, "sku"),
    }


def lookup_product_columns(products: dict, row: dict) -> dict:
    return {
        name: products.get(sales_product_key(row), {}).get(name)
        for name in ("product_id", "sku", "title", "brand")
    }


def weekly_refresh(t):
    t = changed(
        t, stg_sales=t.stg_sales + [row | {"id": 2**63} for row in ingest_sales(t)]
    )
    inventory_counts = Counter(map(marketplace, ingest_inventory(t)))
    products = last_by_key(refresh_product_dimension(t), product_key)
    fact_rows = []
    for row in t.fct_sales:
        product = lookup_product_columns(products, row)
        fact_rows.append(
            row | product | {"did": "repair"}
            if row["sku"] is None and product["sku"] is not None
            else row
        )
    if any(
        file["ok"] or file["done"]
        for file in filter_configured_marketplaces(t, get_last_week_files(t))
    ):
        for row in first_by_key(t.stg_sales, week_key, staging_order, t.fct_sales):
            fact_rows.append(
                row | lookup_product_columns(products, row) | {"did": "insert"}
            )
    for marketplace_code, rows in group_by_key(fact_rows, marketplace).items():
        actions = Counter(row.get("did") for row in rows)
        counts = {
            "rows_inserted": actions["insert"],
            "rows_repaired": actions["repair"],
            "inventory_rows": inventory_counts[marketplace_code],
        }
        yield aggregate_sales_totals(rows) | counts


# TSV reports


def raw_record_json(t):
    for file in landed(t, "inventory", "listings"):
        for position, record in enumerate(formats.parse_tsv_records(file["payload"])):
            yield {
                "file_id": file["file_id"],
                "row_pos": position,
                "raw_response": json.dumps(record),
            }


def scan_tsv_reports(t):
    for record in raw_record_json(t):
        for name, cell in json.loads(record["raw_response"]).items():
            yield record | {
                "column_name": name,
                "cell": cell,
                "cleaned": formats.cleaned(cell),
            }


def unreadable_tsv_reports(t):
    files = landed(t, "inventory", "listings")
    return [
        file | {"reason": "bad_gzip"}
        for file in files
        if formats.decompress_payload(file["payload"]) is None
    ]


def clean_text(t):
    return [
        row
        for row in scan_tsv_reports(t)
        if row["cell"] and row["cell"] != row["cleaned"]
    ]


def safe_int(t):
    records = [
        record
        for file in landed(t, "inventory")
        for record in formats.parse_tsv_records(file["payload"])
    ]
    value_counts = Counter(
        record.get(header)
        for record in records
        for header in formats.INVENTORY_QUANTITY_COLUMNS.values()
    )
    return [
        {"cell": cell, "quantity": formats.quantity(cell), "cells": n}
        for cell, n in value_counts.items()
    ]


def report_header_drift(t):
    feed_columns = {
        "inventory": formats.INVENTORY_TEXT_COLUMNS
        | formats.INVENTORY_QUANTITY_COLUMNS,
        "listings": formats.LISTING_TEXT_COLUMNS,
    }
    files = [
        f | {"header": tuple(table[0])}
        for f in landed(t, *feed_columns)
        if (table := formats.parse_tsv_table(f["payload"]))
    ]
    for (feed, header), group in group_by_key(
        files, itemgetter("feed", "header")
    ).items():
        yield {
            "feed": feed,
            "header_line": "\t".join(header),
            "missing_columns": ",".join(
                sorted(set(feed_columns[feed].values()) - set(header))
            ),
            "files": len(group),
            "marketplace_count": len(set(map(marketplace, group))),
            "first_date": min(file["report_date"] for file in group),
            "last_date": max(file["report_date"] for file in group),
        }


def normalize_inventory(t):
    return [
        file | row
        for file in landed(t, "inventory")
        for row in formats.stock_rows(file["payload"])
    ]


def stage_inventory(t):
    return first_by_key(
        normalize_inventory(t), snapshot_key, arrival_order, t.stg_inventory
    )


def with_product_ids(inventory_rows, products):
    products_by_sku = group_by_key(products, sku_key)
    for row in inventory_rows:
        best_match = min(
            products_by_sku[sku_key(row)],
            key=lambda p: (p["asin"] != row["asin"], p["asin"]),
            default={},
        )
        yield row | {"product_id": best_match.get("product_id")}


def stream_inventory_ingest(t):
    return with_product_ids(
        first_by_key(normalize_inventory(t), snapshot_key, arrival_order), t.dim_product
    )


def ingest_inventory(t):
    files = [
        file
        for file in filter_configured_marketplaces(t, landed(t, "inventory"))
        if file["report_date"] == NOW.date()
    ]
    succeeded = {
        file["marketplace"]
        for file in files
        if formats.decompress_payload(file["payload"]) is not None
    }
    staged = t.stg_inventory + stage_inventory(changed(t, report_files=files))
    rebuilt = with_product_ids(
        [row for row in staged if row["marketplace"] in succeeded], t.dim_product
    )
    fact_rows = last_by_key([*t.fct_inventory, *rebuilt], snapshot_key).values()
    return [
        formats.with_inventory_totals(row)
        for row in fact_rows
        if row["snapshot_date"] == NOW.date()
    ]


def normalize_listings(t):
    return [
        file | row
        for file in landed(t, "listings")
        for row in formats.listing_rows(file["payload"])
    ]


def upsert_listings(t):
    table = last_by_key(t.stg_listings, sku_key, itemgetter("updated_at", "id"))
    for key, rows in group_by_key(t.stg_listings, sku_key).items():
        table[key] = table[key] | {"loaded_at": min(row["loaded_at"] for row in rows)}
    for key, row in last_by_key(normalize_listings(t), sku_key, arrival_order).items():
        table[key] = row | {
            "updated_at": NOW,
            "loaded_at": table.get(key, row)["loaded_at"],
        }
    return table.values()


def min_sku_by_product(listings) -> dict:
    return {
        key: min(row["sku"] for row in rows)
        for key, rows in group_by_key(listings, product_key).items()
    }


def refresh_listings(t):
    files = filter_configured_marketplaces(t, landed(t, "listings"))
    any_readable = any(
        formats.decompress_payload(file["payload"]) is not None for file in files
    )
    listing_skus = (
        min_sku_by_product(upsert_listings(changed(t, report_files=files)))
        if any_readable
        else {}
    )
    skus = {
        p["product_id"]: listing_skus.get(product_key(p), p["sku"])
        for p in t.dim_product
    }
    remapped = Counter(
        m["marketplace"]
        for m in t.identity_map
        if skus.get(m["product_id"]) not in (None, m["sku"])
    )
    for marketplace_code, products in group_by_key(t.dim_product, marketplace).items():
        with_sku = sum(skus[p["product_id"]] is not None for p in products)
        yield {
            "marketplace": marketplace_code,
            "total_products": len(products),
            "with_sku": with_sku,
            "without_sku": len(products) - with_sku,
            "coverage_pct": (Decimal(100 * with_sku) / len(products)).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            ),
            "dim_updated": sum(skus[p["product_id"]] != p["sku"] for p in products),
            "map_updated": remapped[marketplace_code] if any_readable else 0,
        }


def listing_changes(t):
    staged = last_by_key(t.stg_listings, sku_key)
    incoming = last_by_key(normalize_listings(t), sku_key, arrival_order)
    incoming_marketplaces = {marketplace_code for marketplace_code, _ in incoming}
    for marketplace_code, sku in staged.keys() | incoming.keys():
        old = staged.get((marketplace_code, sku), {})
        new = incoming.get((marketplace_code, sku), {})
        row = {
            "marketplace": marketplace_code,
            "sku": sku,
            "old_asin": old.get("asin"),
            "new_asin": new.get("asin"),
        }
        row |= {"old_status": old.get("status"), "new_status": new.get("status")}
        change_flags = {
            "added": not old,
            "vanished": not new,
            "moved": row["old_asin"] != row["new_asin"],
        }
        change_flags |= {"status": row["old_status"] != row["new_status"]}
        if marketplace_code in incoming_marketplaces and any(change_flags.values()):
            yield row | {
                "change_kind": next(
                    kind for kind, applies in change_flags.items() if applies
                )
            }


# Catalog


def flatten_catalog_items(t):
    return [
        response | formats.parse_catalog_item(response["payload"].encode())
        for response in t.catalog_responses
    ]


def get_readable_items(t) -> list:
    return sorted(
        (item for item in flatten_catalog_items(t) if item["readable"]), key=fetch_order
    )


def first_array_value(t):
    return [
        item | {"attribute": name, "value": item[name]}
        for item in get_readable_items(t)
        for name in ATTRIBUTES[1:]
    ]


def resolve_parent_asin(t):
    groups = group_by_key(
        get_readable_items(t), itemgetter("marketplace", "asin", "parent_asin")
    ).values()
    return [
        items[0] | {"documents": len(items)}
        for items in groups
        if items[0]["parent_asin"] is not None
    ]


def scan_catalog_items(t):
    sales_keys = set(map(sales_product_key, t.stg_sales))
    return [
        item for item in flatten_catalog_items(t) if product_key(item) in sales_keys
    ]


def active_asins(t):
    items = group_by_key(flatten_catalog_items(t), product_key)
    for marketplace_code, asin in set(map(sales_product_key, t.stg_sales)):
        readable = [item["readable"] for item in items[marketplace_code, asin]]
        state = "ok" if any(readable) else "failed" if readable else "not_fetched"
        if asin is not None:
            yield {
                "marketplace": marketplace_code,
                "child_asin": asin,
                "fetch_state": state,
                "responses": len(readable),
            }


def failed_catalog_items(t):
    items = group_by_key(
        sorted(flatten_catalog_items(t), key=fetch_order, reverse=True), product_key
    )
    existing_keys = set(map(product_key, t.dim_product))
    for key in set(
        map(sales_product_key, filter_configured_marketplaces(t, t.stg_sales))
    ):
        failures = list(
            itertools.takewhile(lambda item: not item["readable"], items[key])
        )
        last_failure = formats.get_nested(failures, 0)
        last_success = formats.get_nested(items[key][len(failures) :], 0)
        if key[1] is not None and (last_failure or not last_success):
            is_object = (
                last_failure
                and formats.document(last_failure["payload"].encode(), {}) is not None
            )
            yield dict(zip(("marketplace", "asin"), key)) | {
                "reason": (
                    "not_fetched"
                    if not last_failure
                    else "wrong_shape" if is_object else "bad_json"
                ),
                "response_id": formats.get_nested(last_failure, "response_id"),
                "failed_at": formats.get_nested(last_failure, "fetched_at"),
                "last_good_at": formats.get_nested(last_success, "fetched_at"),
                "failures": len(failures),
                "has_product": key in existing_keys or bool(last_success),
            }


def upsert_catalog_items(t):
    for (marketplace_code, asin), item in last_by_key(
        get_readable_items(t), product_key
    ).items():
        s3_key = f"amazon/catalog/{marketplace_code}/{asin}.json"
        yield item | {
            "raw_response": item["payload"],
            "updated_at": item["fetched_at"],
            "s3_key": s3_key,
        }


def merge_product_dimension(t, items) -> list:
    products = {
        product_key(p): p | {"kept_product_id": p["product_id"], "is_new": False}
        for p in t.dim_product
    }
    insert_defaults = {
        "product_id": NEW_ID,
        "kept_product_id": None,
        "is_new": True,
        "sku": None,
    }
    for item in items:
        products[product_key(item)] = (
            products.get(product_key(item), insert_defaults) | item
        )
    return list(products.values())


def stream_product_dimension(t):
    return merge_product_dimension(t, upsert_catalog_items(t))


def build_dim_product(t):
    return merge_product_dimension(
        t, [item | {"updated_at": NOW} for item in upsert_catalog_items(t)]
    )


def assign_surrogate_keys(t):
    sales_keys = set(map(sales_product_key, t.stg_sales))
    return merge_product_dimension(
        t,
        [
            {"marketplace": marketplace_code, "asin": asin}
            for marketplace_code, asin in sales_keys
            if asin is not None
        ],
    )


def refresh_product_dimension(t) -> list:
    return build_dim_product(
        changed(
            t,
            catalog_responses=filter_configured_marketplaces(t, scan_catalog_items(t)),
        )
    )


def refresh_catalog(t):
    products = last_by_key(refresh_product_dimension(t), product_key)
    identities = last_by_key(t.identity_map, sales_product_key)
    for key, rows in group_by_key(
        [row for row in t.stg_sales if row["child_asin"] is not None], sales_product_key
    ).items():
        latest_week = max(row["start_date"] for row in rows)
        parents = {
            row["parent_asin"] for row in rows if row["start_date"] == latest_week
        } - {None}
        identities[key] = (
            rows[0]
            | lookup_product_columns(products, rows[0])
            | {"parent_asin": min(parents, default=None)}
        )
    for row in identities.values():
        existing_id = None if row["product_id"] == NEW_ID else row["product_id"]
        yield row | {
            "resolved": row["product_id"] is not None,
            "kept_product_id": existing_id,
        }


def product_attribute_history(t):
    tracked_attributes = itemgetter("title", "brand", "product_type", "parent_asin")
    for items in group_by_key(get_readable_items(t), product_key).values():
        versions = [
            next(group) for _, group in itertools.groupby(items, tracked_attributes)
        ]
        end_times = [item["fetched_at"] for item in versions[1:]] + [None]
        for version_no, (item, valid_to) in enumerate(zip(versions, end_times), 1):
            yield item | {
                "version_no": version_no,
                "valid_from": item["fetched_at"],
                "valid_to": valid_to,
            }


def variation_roots(t):
    parents = {product_key(item): item["parent_asin"] for item in get_readable_items(t)}
    for marketplace_code, asin in parents:
        path = [asin]
        while (
            parent := parents.get((marketplace_code, path[-1]))
        ) is not None and parent not in path:
            path.append(parent)
        in_cycle = parent not in (None, path[-1])
        root = (
            {"root_asin": None, "depth": None}
            if in_cycle
            else {"root_asin": path[-1], "depth": len(path) - 1}
        )
        yield {
            "marketplace": marketplace_code,
            "asin": asin,
            "in_cycle": in_cycle,
        } | root


def product_identity_clusters(t):
    clusters = {}
    for row in t.stg_listings + t.stg_inventory + t.dim_product:
        nodes = [
            (row["marketplace"], id_type, row[id_type]) for id_type in ("sku", "asin")
        ]
        if (
            row["sku"] is not None
            and row["asin"] is not None
            and nodes[1] not in clusters.get(nodes[0], ())
        ):
            merged = frozenset().union(*(clusters.get(node, {node}) for node in nodes))
            clusters |= dict.fromkeys(merged, merged)
    for cluster in set(clusters.values()):
        asins = [
            (marketplace_code, identifier)
            for marketplace_code, id_type, identifier in cluster
            if id_type == "asin"
        ]
        summary = {
            "cluster_asin": min(asins)[1],
            "asin_count": len(asins),
            "sku_count": len(cluster) - len(asins),
        }
        yield from (
            {"marketplace": marketplace_code, "asin": asin} | summary
            for marketplace_code, asin in asins
        )


def match_unlinked_listings(t):
    def tokenize(text):
        return {word.lower() for word in re.findall("[A-Za-z0-9]+", text or "")}

    products = group_by_key(
        [product | {"words": tokenize(product["title"])} for product in t.dim_product],
        marketplace,
    )
    for listing in t.stg_listings:
        if listing["asin"] is None and (tokens := tokenize(listing["item_name"])):
            candidates = products[listing["marketplace"]]
            scores = [
                (-len(tokens & p["words"]) / len(tokens | p["words"]), p["asin"])
                for p in candidates
            ]
            score, asin = min(scores, default=(0, None))
            if -score >= 0.6:
                yield listing | {"suggested_asin": asin, "similarity": -score}


# Archive


def parse_archive_path(t):
    return [obj | formats.parse_archive_key(obj["s3_key"]) for obj in t.archive_objects]


def get_valid_objects(t, feed) -> list:
    return [
        obj for obj in parse_archive_path(t) if obj["feed"] == feed and obj["is_valid"]
    ]


def get_replayed_files(t):
    for file in parse_archive_path(t):
        if file["feed"] == "sales" and file["s3_key"].endswith(".json.gz"):
            reason, rows = formats.parse_sales_report(
                file["payload"] if file["payload"][:2] == b"\x1f\x8b" else b"\x1f\x8b"
            )
            if reason in (None, "bad_value") and not (
                file["is_valid"] and (rows or reason)
            ):
                reason = "no rows parsed"
            yield file | {"reason": reason, "rows": [] if reason else rows}


def replay_sales(t):
    return first_by_key(
        flatten_file_rows(get_replayed_files(t)),
        week_key,
        itemgetter("s3_key", "row_pos"),
    )


def ingest_sales_manifest(t):
    latest_files = last_by_key(
        landed(t, "sales"), itemgetter("s3_key"), itemgetter("landed_at", "file_id")
    )
    events_with_ids = [
        event
        for event in t.job_events
        if None not in (event["report_id"], event["document_id"])
    ]
    latest_events = last_by_key(
        events_with_ids, itemgetter("s3_key", "file_checksum"), itemgetter("seq")
    )
    rows = []
    for key, obj in (
        last_by_key(t.archive_objects, itemgetter("s3_key")) | latest_files
    ).items():
        file, checksum = (
            formats.parse_archive_key(key),
            hashlib.sha256(obj["payload"]).hexdigest(),
        )
        if file["feed"] == "sales" and file["is_valid"]:
            ids = latest_files.get(key) or latest_events.get((key, checksum)) or file
            file |= {
                "report_id": ids["report_id"],
                "report_document_id": ids.get("document_id"),
            }
            file |= {"s3_key": key, "file_checksum": checksum, "loaded_at": NOW}
            rows += [
                file | row for row in formats.parse_sales_report(obj["payload"])[1]
            ]
    return first_by_key(rows, report_key, itemgetter("s3_key", "row_pos"), t.stg_sales)


def _parse_raw_rows(feed: str, payload: bytes) -> list[dict] | None:
    """Parse a raw file into rows, or return None if it cannot be loaded."""
    if feed == "sales":
        reason, rows = formats.parse_sales_report(payload)
        return None if reason else rows
    if feed == "catalog":
        item = formats.parse_catalog_item(payload)
        return [item] if item["readable"] else None
    parse_rows = formats.stock_rows if feed == "inventory" else formats.listing_rows
    return None if formats.decompress_payload(payload) is None else parse_rows(payload)


def simulate_folder_loads(
    *snapshots: dict[str, bytes]
) -> tuple[list[dict], dict[str, list[dict]]]:
    """Simulate one incremental load per folder snapshot; return the files processed and the staged rows per feed."""
    key_funcs = {
        "sales": week_key,
        "inventory": snapshot_key,
        "listings": sku_key,
        "catalog": product_key,
    }
    processed_files = []
    loaded_payloads = {}
    staged = {feed: {} for feed in key_funcs}
    for run, snapshot in enumerate(snapshots, 1):
        for s3_key, payload in sorted(snapshot.items()):
            file = formats.parse_archive_key(s3_key) | {"run": run, "s3_key": s3_key}
            if not file["is_valid"] or loaded_payloads.get(s3_key) == payload:
                continue
            feed, rows = file["feed"], _parse_raw_rows(file["feed"], payload)
            loaded_payloads[s3_key], count_before = (
                None if rows is None else payload
            ), len(staged[feed])
            for row in (
                file | {"snapshot_date": file["start_date"]} | row for row in rows or []
            ):
                if (
                    feed in ("listings", "catalog")
                    or key_funcs[feed](row) not in staged[feed]
                ):
                    staged[feed][key_funcs[feed](row)] = row
            counts = {
                "rows_parsed": len(rows or []),
                "keys_added": len(staged[feed]) - count_before,
            }
            processed_files.append(file | counts | {"loaded": rows is not None})
    return processed_files, {feed: list(rows.values()) for feed, rows in staged.items()}


def build_folder_states(t) -> tuple[dict[str, bytes], dict[str, bytes]]:
    """Return the archive contents before and after writing all landed payloads, overwriting existing keys."""
    before = {file["s3_key"]: file["payload"] for file in t.archive_objects}
    reports = sorted(
        landed(t, "sales", "inventory", "listings"),
        key=itemgetter("landed_at", "file_id"),
    )
    documents = {
        f"{formats.FEED_PREFIXES['catalog']}{r['marketplace']}/{r['asin']}.json": r[
            "payload"
        ].encode()
        for r in sorted(t.catalog_responses, key=fetch_order)
    }
    return (
        before,
        before | {file["s3_key"]: file["payload"] for file in reports} | documents,
    )


def load_summary(t):
    files = list(get_replayed_files(t))
    failed = filled(files, "reason")
    parsed = len(flatten_file_rows(files))
    inserted = len(replay_sales(t))
    yield {
        "files_processed": len(files),
        "files_succeeded": len(files) - failed,
        "files_failed": failed,
        "rows_parsed": parsed,
        "rows_inserted": inserted,
        "duplicates_skipped": parsed - inserted,
        "ok": bool(files) and not failed,
    }


def first_failures(t):
    failed = sorted(
        (file for file in get_replayed_files(t) if file["reason"]),
        key=itemgetter("s3_key"),
    )
    return [
        file | {"failure_rank": n, "more_failures": len(failed[20:])}
        for n, file in enumerate(failed[:20], 1)
    ]


def reconcile_replay_with_staging(t):
    compared_values = itemgetter(
        "parent_asin", "sessions", "page_views", "units_ordered", AMOUNT
    )
    replayed = {week_key(row): compared_values(row) for row in replay_sales(t)}
    staged = {
        week_key(row): compared_values(row)
        for row in first_by_key(t.stg_sales, week_key, staging_order)
    }
    for (marketplace_code, week), keys in group_by_key(
        replayed.keys() | staged.keys(), lambda key: key[:2]
    ).items():
        matches = [
            replayed[key] == staged[key]
            for key in keys
            if key in replayed and key in staged
        ]
        if any(key in replayed for key in keys):
            yield {
                "marketplace": marketplace_code,
                "start_date": week,
                "matching": matches.count(True),
                "differing": matches.count(False),
                "only_replayed": sum(key not in staged for key in keys),
                "only_staged": sum(key not in replayed for key in keys),
            }


def replay_inventory(t):
    files = [
        file | {"snapshot_date": file["start_date"]}
        for file in get_valid_objects(t, "inventory")
    ]
    return first_by_key(
        [file | row for file in files for row in formats.stock_rows(file["payload"])],
        snapshot_key,
        storage_order,
    )


def replay_product_identity(t):
    listings = [
        file | row
        for file in get_valid_objects(t, "listings")
        for row in formats.listing_rows(file["payload"])
    ]
    skus = min_sku_by_product(last_by_key(listings, sku_key, storage_order).values())
    items = [
        obj | formats.parse_catalog_item(obj["payload"])
        for obj in get_valid_objects(t, "catalog")
    ]
    return [
        item | {"product_id": NEW_ID, "sku": skus.get(product_key(item))}
        for item in items
        if item["readable"]
    ]


def rebuild_warehouse(t):
    products = last_by_key(replay_product_identity(t), product_key)
    inventory = group_by_key(
        with_product_ids(replay_inventory(t), products.values()), marketplace
    )
    for marketplace_code, rows in group_by_key(
        [row | lookup_product_columns(products, row) for row in replay_sales(t)],
        marketplace,
    ).items():
        counts = {
            "inventory_rows": len(inventory[marketplace_code]),
            "inventory_resolved": filled(inventory[marketplace_code], "product_id"),
        }
        yield aggregate_sales_totals(rows) | counts
