"""Text and number cleaning as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode white space, including no-break spaces, which Java's plain \s misses.
_WS = r"(?U)\s+"
_NOT_ALNUM = r"[^\p{L}\p{N}]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Collapse every run of white space to one space, trim, and turn empty into NULL."""
    return F.nullif(F.trim(F.regexp_replace(_col(c), _WS, " ")), F.lit(""))


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), r"^(?U)\s+|(?U)\s+$", "")


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with empty text as NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def name_key(c: ColumnOrName) -> Column:
    """Matching key for names: lower case with everything outside a-z and 0-9 removed.

    Names written only in other scripts have no key (NULL), so they never match each other.
    """
    return F.nullif(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", ""), F.lit(""))


def first_match(c: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Text of the first match of ``pattern`` (a group of it), or NULL when nothing matches."""
    col = _col(c)
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def extract_int(c: ColumnOrName) -> Column:
    """First integer in the text, thousands separators removed: '1,234 wins' -> 1234, '12.5k' -> 12."""
    raw = F.regexp_extract(clean_text(c), r"-?\d[\d,]*", 0)
    return F.regexp_replace(raw, ",", "").try_cast("bigint")


def extract_amount(c: ColumnOrName) -> Column:
    """First decimal number after removing commas: '$1,500,000' -> 1500000.0."""
    raw = F.regexp_extract(F.regexp_replace(clean_text(c), ",", ""), r"-?\d+(?:\.\d+)?", 0)
    return raw.try_cast("double")


def extract_money(c: ColumnOrName) -> Column:
    """Money amount as decimal(18,2), by the same rule as :func:`extract_amount`."""
    raw = F.regexp_extract(F.regexp_replace(clean_text(c), ",", ""), r"-?\d+(?:\.\d+)?", 0)
    return raw.try_cast("decimal(18,2)")


def extract_fraction(c: ColumnOrName) -> Column:
    """A number, divided by 100 when the text carries a percent sign: '52.5%' -> 0.525."""
    amount = extract_amount(c)
    return F.when(_col(c).contains("%"), amount / 100).otherwise(amount)


def duration_seconds(c: ColumnOrName) -> Column:
    """Clock text to seconds: three digit groups are h:m:s, two are m:s, any other count the first."""
    parts = F.regexp_extract_all(F.coalesce(clean_text(c), F.lit("")), F.lit(r"(\d+)"), 1)
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("bigint")

    return (F.when(n == 3, part(0) * 3600 + part(1) * 60 + part(2))
            .when(n == 2, part(0) * 60 + part(1))
            .when(n >= 1, part(0)))


# Region codes and the words that give them, tested in this order; the first hit wins.
REGION_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("WEU", ("WESTERN EUROPE", "WEU")),
    ("EEU", ("EASTERN EUROPE", "EEU")),
    ("NA", ("NORTH AMERICA", "NA")),
    ("SA", ("SOUTH AMERICA", "SA")),
    ("CN", ("CHINA", "CN")),
    ("SEA", ("SOUTHEAST ASIA", "SEA")),
    ("MENA", ("MENA", "MIDDLE EAST")),
]


def word_padded(c: ColumnOrName) -> Column:
    """Upper-cased text with every run of non-alphanumerics as one space, padded by spaces.

    Whole-word tests then become substring tests for ' WORD ', which cannot hit inside a word.
    """
    return F.concat(F.lit(" "), F.regexp_replace(F.upper(_col(c)), _NOT_ALNUM, " "), F.lit(" "))


def tag_region(c: ColumnOrName, rules: list[tuple[str, tuple[str, ...]]] = REGION_RULES) -> Column:
    """Region code of free text by whole-word rules, first rule in order wins; else NULL."""
    padded = word_padded(c)
    out = None
    for code, words in rules:
        cond = None
        for w in words:
            hit = padded.contains(f" {w} ")
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def series_format(c: ColumnOrName) -> Column:
    """'Bo'+N from 'bo' followed by a digit 1-9 or 'best of' followed by one, first hit, any case."""
    digit = F.regexp_extract(F.lower(_col(c)), r"(?:bo|best of)\s*([1-9])", 1)
    return F.when(F.lower(_col(c)).rlike(r"(?:bo|best of)\s*[1-9]"), F.concat(F.lit("Bo"), digit))


def page_series_format(c: ColumnOrName) -> Column:
    """Series format as written on wiki and stats pages: a 'Bo' with 1, 2, 3 or 5, or 'Best of' a number."""
    label = F.regexp_substr(F.lower(_col(c)), F.lit(r"\b(?:bo ?[1235]\b|best of +[0-9])"))
    return F.concat(F.lit("Bo"), F.right(label, F.lit(1)))


def wiki_tier(c: ColumnOrName) -> Column:
    """Wiki tier text: S, tier 1 or premier -> 1; A, tier 2 or major -> 2; B, tier 3 or minor -> 3;
    otherwise the first integer in the text."""
    col = _col(c)
    return (F.when(col.rlike(r"(?i)\bS\b|tier\s*1|premier"), F.lit(1).cast("bigint"))
            .when(col.rlike(r"(?i)\bA\b|tier\s*2|major"), F.lit(2).cast("bigint"))
            .when(col.rlike(r"(?i)\bB\b|tier\s*3|minor"), F.lit(3).cast("bigint"))
            .otherwise(extract_int(col)))


def feed_tier(c: ColumnOrName) -> Column:
    """Live-feed tier letters S, A, B, C -> 1-4 exactly; anything else is NULL."""
    col = _col(c)
    return (F.when(col == "S", 1).when(col == "A", 2).when(col == "B", 3).when(col == "C", 4)
            .cast("bigint"))


def score_pair(c: ColumnOrName) -> tuple[Column, Column]:
    """The first 'N-N' or 'N:N' score in the text as two integers.

    ISO dates, and any clock time right after them, are removed first, so '2025-10-01' is not 2025-10.
    """
    text = F.regexp_replace(_col(c), r"\b\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2})?)?", " ")
    pat = r"\b(\d+)\s*[-:]\s*(\d+)\b"
    a = F.when(text.rlike(pat), F.regexp_extract(text, pat, 1).try_cast("bigint"))
    b = F.when(text.rlike(pat), F.regexp_extract(text, pat, 2).try_cast("bigint"))
    return a, b


def tag_side(c: ColumnOrName) -> Column:
    """'radiant' if the text mentions Radiant, else 'dire' if it mentions Dire, else NULL."""
    low = F.lower(_col(c))
    return F.when(low.contains("radiant"), "radiant").when(low.contains("dire"), "dire")


def ordered_rule(c: ColumnOrName, rules: list[tuple[str, str]]) -> Column:
    """Value of the first (label, case-insensitive regex) rule whose regex occurs in the text."""
    col = _col(c)
    out = None
    for label, pattern in rules:
        cond = col.rlike(f"(?i){pattern}")
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


# Move kinds on transfer tables, tested in this order.
MOVE_RULES = [("stand-in", r"stand-?in"), ("loan", r"loan")]

# Stage formats named in a tournament section, tested in this order.
STAGE_FORMAT_RULES = [("round robin", r"round robin"), ("GSL", r"gsl"),
                      ("double elimination", r"double elimination"),
                      ("single elimination", r"single elimination")]


def tag_move_type(c: ColumnOrName) -> Column:
    return F.coalesce(ordered_rule(c, MOVE_RULES), F.lit("permanent"))
