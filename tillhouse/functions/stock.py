"""Stock metrics derived from inventory quantity columns. Both use 64-bit arithmetic to avoid overflow."""

_INBOUND_COLUMNS = (
    "inbound_working_quantity",
    "inbound_shipped_quantity",
    "inbound_receiving_quantity",
)

# Total inbound units. Null quantities count as 0, but the total is null if all three are null.
TOTAL_INBOUND = "CASE WHEN coalesce({}) IS NOT NULL THEN {} END".format(
    ", ".join(_INBOUND_COLUMNS),
    " + ".join(f"coalesce({column}, 0L)" for column in _INBOUND_COLUMNS),
)

# Units available for sale. Never null or negative, so unknown stock is treated as out of stock.
AVAILABLE_QUANTITY = (
    "greatest(coalesce(fulfillable_quantity, 0L) - coalesce(reserved_quantity, 0L), 0L)"
)
