"""String column expressions: parsing dirty numbers, normalising names and texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A size such as "19M", "8.5M" or "512k": a number made of digits and dots that ends in
# a digit, followed by a letter or "+" (pattern kept as the catalogue cleaning states it).
SIZE_PATTERN = r"([0-9.]*[0-9]+)([a-zA-Z]|\+)"
# A dotted version number such as "4.0.3".
VERSION_PATTERN = r"([0-9.]*[0-9]+)"


def size_to_mb(c: Column) -> Column:
    """Megabytes from a size text; only a lower-case ``k`` unit is scaled by 1/1000."""
    number = F.regexp_extract(c, SIZE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(c, SIZE_PATTERN, 2)
    return F.when(unit == "k", number / F.lit(1000.0)).otherwise(number)


def count_to_number(c: Column) -> Column:
    """Integer from a count text such as ``10,000+``; NULL when not a number."""
    return F.translate(c, "+,", "").try_cast("long")


def price_to_number(c: Column, precision: str = "decimal(12,2)") -> Column:
    """Decimal from a price text such as ``$4.99``; NULL when not a number."""
    return F.translate(c, "$", "").try_cast(precision)


def dotted_version(c: Column) -> Column:
    """First run of digits and dots ending in a digit, as text; NULL on no match."""
    v = F.regexp_extract(c, VERSION_PATTERN, 1)
    return F.when(v != "", v)


def name_key(c: Column) -> Column:
    """Lower-cased name with every ASCII space removed."""
    return F.replace(F.lower(c), F.lit(" "), F.lit(""))


# Unicode whitespace: ASCII controls tab to carriage return, the information
# separators, next-line, and every space separator (no-break and ideographic included).
WHITESPACE_CHARS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}"
WHITESPACE_CLASS = f"[{WHITESPACE_CHARS}]"
NON_WHITESPACE_CLASS = f"[^{WHITESPACE_CHARS}]"


def lower_strip(c: Column) -> Column:
    """Lower-case and strip outer Unicode whitespace (tabs and no-break spaces too)."""
    return F.regexp_replace(F.lower(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def capitalize(c: Column) -> Column:
    """First character upper-cased and the rest lower-cased."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_case(c: Column) -> Column:
    """Capitalise every run of letters; any non-letter (apostrophe, hyphen) ends a run."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, capitalize), "")


# Emoji and symbol ranges removed from mention names: zero-width joiner, enclosed
# alphanumerics to enclosed ideographic supplement, symbols and pictographs, emoticons,
# transport and map symbols, and a block of supplemental gestures.
EMOJI_PATTERN = (r"[\x{200D}\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}"
                 r"\x{1F680}-\x{1F6FF}\x{1F926}-\x{1F937}]")


def strip_emoji(c: Column) -> Column:
    return F.regexp_replace(c, EMOJI_PATTERN, "")


def strip_urls(c: Column) -> Column:
    """Remove ``http`` and the non-whitespace run after it."""
    return F.regexp_replace(c, f"http{NON_WHITESPACE_CLASS}+", "")


# "<", one or more "u", then the longest non-whitespace run ending in ">" -- escaped
# emoji like "<u+1f600>", and with them any tag that starts with "<u".
ESCAPE_TAG_PATTERN = f"<u+{NON_WHITESPACE_CLASS}*>"


def strip_escape_tags(c: Column) -> Column:
    return F.regexp_replace(c, ESCAPE_TAG_PATTERN, "")


def letters_only(c: Column) -> Column:
    """Every character outside ASCII letters becomes a space."""
    return F.regexp_replace(c, r"[^a-zA-Z]", " ")


def squeeze_whitespace(c: Column) -> Column:
    """Strip the ends and collapse whitespace runs (Unicode spaces included) to one."""
    return F.regexp_replace(F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " "), r"^ | $", "")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def digits_to_int(c: Column) -> Column:
    """Every digit of the text concatenated, so ``1h 30`` is 130."""
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("int")


def replace_literals(c: Column, pairs: list[tuple[str, str]]) -> Column:
    """Replace each literal substring by its replacement, in the order given (an empty
    replacement removes it)."""
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c
