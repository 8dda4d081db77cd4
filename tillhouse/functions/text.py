"""SQL expressions for cleaning report cells and tokenizing product names."""

from tillhouse.functions.sql import literal

# All Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_text(cell: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return f"nullif(btrim({cell}, {literal(WHITE_SPACE)}), '')"


def safe_int(cell: str) -> str:
    """Parse an optional sign and ASCII digits as a 32-bit integer, returning null for anything else."""
    pattern = f"^[{WHITE_SPACE}]*+([+-]?[0-9]++)[{WHITE_SPACE}]*+\\z"
    return f"try_cast(nullif(regexp_extract({cell}, {literal(pattern)}, 1), '') AS int)"


def words(text: str) -> str:
    """Split text into distinct lowercase tokens of ASCII letters and digits.

    Other characters are removed before lowercasing, because a few (such as the Kelvin sign) lowercase to ASCII.
    """
    return f"array_distinct(array_remove(split(lower(regexp_replace({text}, '[^A-Za-z0-9]+', ' ')), ' '), ''))"
