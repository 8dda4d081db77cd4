"""Output columns of each query checked against a brute-force reference. Reference rows may have extra columns."""

FILE_ROW_COLUMNS = "file_id row_pos"
JOB_COLUMNS = "marketplace report_id document_id"
SALES_COLUMNS = """marketplace start_date end_date child_asin parent_asin sku sessions page_views buy_box_percentage
    unit_session_percentage units_ordered ordered_product_sales_amount ordered_product_sales_currency"""
LINEAGE_COLUMNS = "report_document_id s3_key file_checksum loaded_at"
QUANTITY_COLUMNS = """fulfillable_quantity reserved_quantity inbound_working_quantity inbound_shipped_quantity
    inbound_receiving_quantity unsellable_quantity"""
INVENTORY_COLUMNS = f"""snapshot_date marketplace sku asin fnsku product_name condition_type {QUANTITY_COLUMNS} total_quantity
    total_inbound_quantity"""
INVENTORY_FACT_COLUMNS = f"""snapshot_date marketplace sku product_id asin fnsku {QUANTITY_COLUMNS} total_inbound_quantity
    available_quantity"""
LISTING_COLUMNS = "asin item_name status condition_type raw_response"
ATTRIBUTE_COLUMNS = (
    "parent_asin title brand product_type color item_size variation_theme"
)
SALES_TOTAL_COLUMNS = (
    "marketplace earliest_week latest_week total_rows total_units total_revenue"
)

RESULT_COLUMNS = {
    "active_asins": "marketplace child_asin fetch_state responses",
    "assign_surrogate_keys": "marketplace asin product_id is_new",
    "attach_lineage": f"{FILE_ROW_COLUMNS} marketplace child_asin report_id {LINEAGE_COLUMNS}",
    "backfill_sales": "marketplace start_date end_date outcome rows_inserted units revenue",
    "build_dim_product": f"asin marketplace product_id kept_product_id is_new sku {ATTRIBUTE_COLUMNS} updated_at",
    "clean_text": f"{FILE_ROW_COLUMNS} column_name cell cleaned",
    "failed_catalog_items": "marketplace asin reason response_id failed_at last_good_at failures has_product",
    "first_array_value": "response_id attribute value",
    "first_failures": "failure_rank s3_key reason more_failures",
    "flatten_catalog_items": f"response_id asin marketplace readable {ATTRIBUTE_COLUMNS}",
    "flatten_sales_traffic": f"{FILE_ROW_COLUMNS} report_id {SALES_COLUMNS}",
    "incremental_sales_ingest": f"report_id {SALES_COLUMNS}",
    "ingest_inventory": INVENTORY_FACT_COLUMNS,
    "ingest_sales": f"report_id {SALES_COLUMNS} {LINEAGE_COLUMNS}",
    "ingest_sales_dry_run": f"{JOB_COLUMNS} request_status s3_key file_checksum downloaded_at error_message",
    "ingest_sales_manifest": f"report_id {SALES_COLUMNS} {LINEAGE_COLUMNS}",
    "listing_changes": "marketplace sku change_kind old_asin new_asin old_status new_status",
    "load_summary": "files_processed files_succeeded files_failed rows_parsed rows_inserted duplicates_skipped ok",
    "match_unlinked_listings": "marketplace sku suggested_asin similarity",
    "normalize_inventory": f"{FILE_ROW_COLUMNS} {INVENTORY_COLUMNS}",
    "normalize_listings": f"{FILE_ROW_COLUMNS} marketplace sku {LISTING_COLUMNS}",
    "parse_archive_path": "s3_key feed is_valid marketplace start_date end_date report_id asin",
    "product_attribute_history": "marketplace asin version_no title brand product_type parent_asin valid_from valid_to",
    "product_identity_clusters": "marketplace asin cluster_asin asin_count sku_count",
    "quarantine_bad_files": "file_id marketplace ok reason rows_parsed",
    "raw_record_json": f"{FILE_ROW_COLUMNS} raw_response",
    "rebuild_warehouse": f"{SALES_TOTAL_COLUMNS} rows_with_product rows_with_sku inventory_rows inventory_resolved",
    "reconcile_replay_with_staging": "marketplace start_date matching differing only_replayed only_staged",
    "refresh_catalog": "child_asin marketplace parent_asin product_id kept_product_id resolved sku title brand",
    "refresh_listings": "marketplace total_products with_sku without_sku coverage_pct dim_updated map_updated",
    "replay_inventory": f"{INVENTORY_COLUMNS} report_id s3_key",
    "replay_product_identity": f"asin marketplace product_id sku {ATTRIBUTE_COLUMNS}",
    "replay_sales": f"{SALES_COLUMNS} report_id s3_key",
    "report_header_drift": "feed header_line missing_columns files marketplace_count first_date last_date",
    "rerun_sales_marketplace": "file_id report_id outcome rows_parsed rows_inserted",
    "resolve_parent_asin": "marketplace asin parent_asin documents",
    "safe_int": "cell quantity cells",
    "scan_catalog_items": "response_id marketplace asin readable",
    "scan_sales_reports": "file_id marketplace report_date is_gzip reason rows_parsed asins",
    "scan_tsv_reports": f"{FILE_ROW_COLUMNS} column_name cell",
    "stage_inventory": f"{INVENTORY_COLUMNS} report_id {LINEAGE_COLUMNS}",
    "stage_sales_by_report": "file_id rows_parsed rows_inserted duplicates_skipped units_inserted revenue_inserted",
    "stage_sales_by_week": f"report_id {SALES_COLUMNS} {LINEAGE_COLUMNS}",
    "stream_inventory_ingest": INVENTORY_FACT_COLUMNS,
    "stream_product_dimension": f"asin marketplace product_id kept_product_id sku {ATTRIBUTE_COLUMNS} updated_at",
    "unreadable_tsv_reports": "file_id feed marketplace report_date reason",
    "upsert_catalog_items": f"asin marketplace {ATTRIBUTE_COLUMNS} raw_response s3_key updated_at",
    "upsert_listings": f"sku marketplace {LISTING_COLUMNS} s3_key loaded_at updated_at",
    "variation_roots": "marketplace asin root_asin depth in_cycle",
    "weekly_refresh": f"{SALES_TOTAL_COLUMNS} rows_inserted rows_repaired rows_with_product inventory_rows",
}
