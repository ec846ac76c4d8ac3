"""Find secrets in texts: credential patterns, and strings whose characters look random.

Three patterns name common credentials: a key assigned a value (`assign`), an access key id (`access`) and a long
hexadecimal number (`hex`). Strings that no pattern covers are judged by their Shannon entropy: a window slides over
each candidate string, and the string is reported (`entropy`) when some window reaches the threshold of the string's
character class. Everything is a Spark SQL expression; no Python runs on the executors.

A null text has no spans. Each input row gives one output row, repeated rows and ids included.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MARK, _INSTEAD = "\x01", "\x02"
_ASSIGN = r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "entropy")
_PATTERNS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    # Possessive look-ahead: a candidate holds at least one digit, so ordinary long words are passed over.
    "entropy": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}",
}
MIN_VALUE = 12


class CharacterClass(NamedTuple):
    """A string whose characters all lie in `alphabet` is random when a window's entropy reaches `bits`."""

    name: str
    alphabet: str
    bits: float


_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("digits", _DIGITS, 3.2),
    CharacterClass("hexadecimal", _DIGITS + "ABCDEFabcdef", 3.0),
    CharacterClass("base64", _DIGITS + _LETTERS + _LETTERS.upper() + "+/_-", 3.8),
)
WINDOW = 20
#: Strings that look random but are not secret: unique ids, runs of the alphabet, and paths of plain words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"(?i)0123456789|abcdefghijkl",
    r"^[/_-]?([A-Za-z]+[/_-])+[A-Za-z]*[0-9]{0,4}$",
)


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at the matches of a pattern: even places lie between matches, odd places are matches."""
    cut = F.split(F.regexp_replace(text, _PATTERNS[kind], f"{_MARK}$0{_MARK}"), _MARK, -1)
    piece = lambda part, place: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"),
        place.alias("place"),
        F.char_length(part).cast("long").alias("length"),
        F.when(place % 2 == 1, part).alias("found"),
    )
    return F.when(text.rlike(_PATTERNS[kind]), F.transform(cut, piece))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def window_entropy(text: Column, alphabet: str, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any `width` neighbouring characters of `text`.

    The counts of the window's characters are kept as it slides: one count rises and one falls at each step, and the
    sum of count * log2(count) changes by their terms alone. A text shorter than the window gives 0.
    """
    codes = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(alphabet)))
    left = F.concat(F.array_repeat(F.lit(0), width), codes)
    steps = F.zip_with(codes, left, lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))
    steps = F.filter(steps, lambda step: step.enters.isNotNull())
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("best"),
    )

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step.enters, step.leaves
        rises, falls = state.counts[enters], state.counts[leaves]
        change = _weight(rises + 1) - _weight(rises) + F.when(leaves > 0, _weight(falls - 1) - _weight(falls)).otherwise(0.0)
        total = state.sum + F.when(enters == leaves, 0.0).otherwise(change)
        counts = F.transform(
            state.counts, lambda c, code: c + (code == enters).cast("int") - (code == leaves).cast("int")
        )
        entropy = F.lit(math.log2(width)) - total / width
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            (state.seen + 1).alias("seen"),
            F.when(state.seen + 1 >= width, F.greatest(state.best, entropy)).otherwise(state.best).alias("best"),
        )

    return F.aggregate(steps, start, slide, lambda state: state.best)


def looks_random(text: Column, width: int = WINDOW) -> Column:
    """Whether a window reaches the threshold of the narrowest character class that holds the whole string."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    verdict = F.lit(False)
    for kind in reversed(CLASSES):
        inside = F.translate(text, kind.alphabet, "") == ""
        verdict = F.when(inside, window_entropy(text, kind.alphabet, width) >= kind.bits).otherwise(verdict)
    return ~allowed & verdict


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per input row: the columns in `keep` and `spans`, an array of (start, kind, end) by start, then kind.

    Places count code points from 0 and `end` is exclusive. `kind` is an index into KINDS. An entropy span that lies
    inside a span of a pattern is left out, as it would name the same secret twice.
    """
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), _MARK, _INSTEAD)
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, clean.alias("_text"))
    none = F.lit(None).cast("array<struct<kind:int,place:int,length:bigint,found:string>>")
    pieces = F.filter(F.array(*[_pieces(F.col("_text"), kind) for kind in KINDS], none), lambda x: x.isNotNull())
    keys = ["_row", *keep]
    pieces = rows.select(*keys, F.explode_outer(F.flatten(pieces)).alias("_piece")).select(*keys, "_piece.*")
    ends = F.sum("length").over(Window.partitionBy("_row", "kind").orderBy("place"))
    value = F.regexp_extract("found", _ASSIGN, 2)
    valid = (
        F.when(F.col("kind") == KINDS.index("assign"), F.char_length(value) >= MIN_VALUE)
        .when(F.col("kind") == KINDS.index("entropy"), looks_random(F.col("found")))
        .otherwise(True)
    )
    spans = pieces.withColumn("end", ends).select(
        *keys,
        F.when(
            F.col("found").isNotNull() & valid,
            F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end"),
        ).alias("span"),
    )
    named = Window.partitionBy("_row").orderBy("span.start", "span.kind").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("span.kind") < KINDS.index("entropy"), F.col("span.end"))).over(named)
    same = (F.col("span.kind") == KINDS.index("entropy")) & (F.coalesce(reach, F.lit(-1)) >= F.col("span.end"))
    spans = spans.withColumn("same", same).withColumn("span", F.when(~F.coalesce("same", F.lit(False)), F.col("span")))
    return spans.groupBy(*keys).agg(F.array_sort(F.collect_list("span")).alias("spans")).drop("_row")


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a checksum of the pattern spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s.kind < KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
