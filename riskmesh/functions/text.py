"""Text rules: table cleaners, place/street/label normalisers and code cleaners.

Every function maps Columns to a Column built from Spark built-ins, so the
whole rule set stays inside whole-stage code generation; nothing here calls
Python per row.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmesh.functions import let

UNKNOWN = "DESCONHECIDO"

# Listed one by one, as Java looks listed characters up in a table but tries ranges one after the other.
_PLAIN = string.ascii_uppercase + string.digits

# Accented capitals folded by the table cleaner, and the plain letter each becomes.
TABLE_FOLD_FROM = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
TABLE_FOLD_TO = "AAAAAEEEEIIIIOOOOOUUUUC"
_TABLE_FOLD_FROM = TABLE_FOLD_FROM + TABLE_FOLD_FROM.lower()
_TABLE_FOLD_TO = TABLE_FOLD_TO + TABLE_FOLD_TO.lower()

# Upper-cased raw values that the place rule treats as missing (compared untrimmed).
PLACE_SENTINELS = ["NULL", "NAN", "0", ".", "NAO INFORMADO"]

# Whole-word city spellings the place rule rewrites, applied in this order.
CITY_ALIASES = [
    ("S PAULO", "SAO PAULO"),
    ("S BERNARDO", "SAO BERNARDO DO CAMPO"),
    ("S CAETANO", "SAO CAETANO DO SUL"),
    ("S ANDRE", "SANTO ANDRE"),
]

# Street texts containing any of these become unknown.
STREET_BLACKLIST = ["VEDACAO", "VIA PUBLICA", "NAO INFORMADO"]

# Whole-word street abbreviations and their expansions, applied in this order.
STREET_ABBREVIATIONS = [
    ("JD", "JARDIM"),
    ("VL", "VILA"),
    ("STA", "SANTA"),
    ("STO", "SANTO"),
    ("PC", "PRACA"),
    ("TV", "TRAVESSA"),
    ("AV", "AVENIDA"),
    ("R", "RUA"),
]

# Street types stripped once from the start of a street when a space follows.
STREET_TYPES = [
    "RUA", "AVENIDA", "TRAVESSA", "PRACA", "ALAMEDA",
    "ESTRADA", "RODOVIA", "LADEIRA", "VIADUTO", "MARGINAL",
]

# Upper-cased raw values that the label rule treats as missing.
LABEL_SENTINELS = ["NULL", "NAN", ".", "", "NONE", "NAO INFORMADO"]


def _decomposition_tables():
    """Derive the accent-stripping tables from Unicode compatibility decomposition.

    For Latin code points, NFKD followed by dropping non-spacing marks gives the
    plain form. One-to-one results feed ``translate``; one-to-many results
    (ligatures, fractions) need ``replace``; empty results are deleted.
    """
    ranges = list(range(0x00A0, 0x0250)) + list(range(0x1E00, 0x1F00))
    src, dst, deleted, multi = [], [], [], []
    for cp in ranges:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if unicodedata.category(c) != "Mn")
        if base == ch:
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif not base:
            deleted.append(ch)
        else:
            multi.append((ch, base))
    return "".join(src) + "".join(deleted), "".join(dst), multi


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _decomposition_tables()

# Every character Python counts as white space, as one string and as a regex class.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
_WS = "".join(f"\\x{{{ord(ch):04X}}}" for ch in WHITESPACE)


def strip_accents(c: Column) -> Column:
    """Compatibility-decompose and drop combining marks (NFKD without Mn)."""
    out = F.regexp_replace(c, r"\p{Mn}+", "")
    out = F.translate(out, _FOLD_SRC, _FOLD_DST)
    for ch, base in _FOLD_MULTI:
        out = F.replace(out, F.lit(ch), F.lit(base))
    return out


def is_ascii(c: Column) -> Column:
    """Whether every character takes one byte, so that no accents need folding; far cheaper than folding."""
    return F.octet_length(c) == F.char_length(c)


def _words_of(letters: str) -> str:
    """Pattern of texts made of these characters in words with one space between; the empty text is none."""
    return rf"\A[{letters}]++(?: [{letters}]++)*+\z"


def strip_ws(c: Column) -> Column:
    """Trim all Unicode white space at both ends (Spark's trim only drops spaces)."""
    return F.btrim(c, F.lit(WHITESPACE))


def _table_clean(c: Column, keep: str) -> Column:
    """Shared body of the table cleaners; ``keep`` lists the punctuation that survives.

    A value whose letters are plain, with only kept characters and no double, leading or
    trailing space, is only upper-cased, which is the common case. Each run of other
    characters becomes one space, whether white space or punctuation.
    """
    return let(c, lambda v: _clean_value(v, keep))


def _clean_value(c: Column, keep: str) -> Column:
    # Accents go first, as upper-casing plain letters is far cheaper.
    plain = F.upper(F.when(is_ascii(c), c).otherwise(F.translate(c, _TABLE_FOLD_FROM, _TABLE_FOLD_TO)))
    slow = F.regexp_replace(strip_ws(plain), f"[^{_PLAIN}{keep}]+", " ")
    return F.when(c.isNull(), F.lit(UNKNOWN)).when(c.rlike(_words_of(f"{_PLAIN}{string.ascii_lowercase}{keep}")), F.upper(c)).otherwise(slow)


def clean_silver(c: Column) -> Column:
    """Silver table cleaner: upper, trim, fold accents, keep A-Z 0-9 space _ / : . -, collapse spaces.

    The trim happens before punctuation turns into spaces, so a value ending in
    punctuation keeps one trailing space. Null becomes the unknown sentinel.
    """
    return _table_clean(c, "_/:.\\-")


def clean_gold(c: Column) -> Column:
    """Gold table cleaner: the silver cleaner that also blanks / : . and -."""
    return _table_clean(c, "_")


def _apply_city_aliases(c: Column) -> Column:
    """Rewrite abbreviated city names; one combined test skips the chain for most values."""
    def chain(v):
        out, found = v, F.lit(False)
        for wrong, right in CITY_ALIASES:
            out = F.regexp_replace(out, rf"\b{wrong}\b", right)
            found = found | v.contains(wrong)
        return F.when(found, out).otherwise(v)
    return let(c, chain)


def normalize_place(c: Column) -> Column:
    """Join key for a city or neighbourhood name.

    Sentinels and null give the unknown marker; otherwise accents are stripped,
    the text is upper-cased, every non-alphanumeric character becomes a space,
    spaces collapse, and abbreviated city names are expanded.
    """
    return let(c, _normalize_place)


def _normalize_place(c: Column) -> Column:
    # Most values are plain words already and skip the chain.
    out = F.when(is_ascii(c), F.upper(c)).otherwise(F.upper(strip_accents(c)))
    out = strip_ws(F.regexp_replace(out, rf"[^{_PLAIN}\x1C-\x1F]+", " "))
    out = F.when(F.upper(c).rlike(_words_of(_PLAIN)), F.upper(c)).otherwise(out)
    out = strip_ws(_apply_city_aliases(out))
    return F.when(c.isNull() | F.upper(c).isin(PLACE_SENTINELS), F.lit(UNKNOWN)).otherwise(
        let(out, lambda o: F.when(o == "", F.lit(UNKNOWN)).otherwise(o)))


def place_of_clean(c: Column) -> Column:
    """``normalize_place`` of a text that ``clean_silver`` made, which is never null and has only plain capitals."""
    return let(c, _place_of_clean)


def _place_of_clean(c: Column) -> Column:
    words = F.when(c.rlike(_words_of(_PLAIN)), c).otherwise(F.trim(F.regexp_replace(c, f"[^{_PLAIN}]+", " ")))
    aliased = words
    for wrong, right in CITY_ALIASES:
        aliased = F.regexp_replace(aliased, rf"\b{wrong}\b", right)
    any_alias = c.rlike("(" + "|".join(wrong.replace(" ", f"[^{_PLAIN}]+") for wrong, _ in CITY_ALIASES) + ")")
    return F.when(c.isin(PLACE_SENTINELS) | ~c.rlike(f"[{_PLAIN}]"), F.lit(UNKNOWN)).when(any_alias, aliased).otherwise(words)


def normalize_street(c: Column) -> Column:
    """Join key for a street: the place key, blacklist, abbreviation expansion, street type stripped."""
    return street_of_place(normalize_place(c))


def street_of_place(place: Column) -> Column:
    """The street key of a text's place key."""
    return let(place, _street_from_place)


def _street_from_place(place: Column) -> Column:
    out = place
    for abbr, full in STREET_ABBREVIATIONS:
        out = F.regexp_replace(out, rf"\b{abbr}\b", full)
    any_abbr = place.rlike(r"\b(" + "|".join(a for a, _ in STREET_ABBREVIATIONS) + r")\b")
    out = F.when(any_abbr, out).otherwise(place)
    out = strip_ws(F.regexp_replace(out, r"^(" + "|".join(STREET_TYPES) + r")\s+", ""))
    unknown = place == UNKNOWN
    for term in STREET_BLACKLIST:
        unknown = unknown | place.contains(term)
    return F.when(unknown, F.lit(UNKNOWN)).otherwise(out)


def street_prefix(c: Column, length: int = 10) -> Column:
    """Street key without spaces, cut to ``length`` characters."""
    return F.substring(F.replace(c, F.lit(" "), F.lit("")), 1, length)


def normalize_label(c: Column) -> Column:
    """Gazetteer label: strip accents, delete punctuation, upper-case, trim; inner spaces kept."""
    return let(c, _normalize_label)


def _normalize_label(c: Column) -> Column:
    out = F.regexp_replace(strip_accents(c), f"[^a-zA-Z0-9{_WS}]", "")
    out = strip_ws(F.upper(out))
    return F.when(c.isNull() | F.upper(c).isin(LABEL_SENTINELS), F.lit(UNKNOWN)).otherwise(out)


def clean_sector_code(c: Column, length: int = 15) -> Column:
    """Census sector code: drop a trailing '.0', then every non-digit, keep the first ``length``."""
    out = F.regexp_replace(F.regexp_replace(c, r"\.0$", ""), r"[^0-9]", "")
    return F.substring(out, 1, length)


_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(c: Column) -> Column:
    """Strict numeric text to double; anything else is null."""
    return let(c, lambda v: F.when(v.rlike(_NUMBER), F.trim(v).try_cast("double")))


def parse_decimal(c: Column) -> Column:
    """Number whose first comma is a decimal point; invalid text is null."""
    return parse_number(F.regexp_replace(c, r"^([^,]*),", "$1."))


def blank_to_null(c: Column) -> Column:
    """Null when the text is null or blank after trimming."""
    return let(c, lambda v: F.when(strip_ws(v) != "", v))
