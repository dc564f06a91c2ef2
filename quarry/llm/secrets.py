"""Finding credentials in text by patterns and by a battery of randomness tests.

Three patterns find credentials with a known look.  The battery finds others: every long token
gets an inferred encoding (its alphabet), and three tests ask whether its characters could be
drawn at random from it: chi-squared uniformity, runs of character classes and serial
correlation.  Short tokens pass such tests too easily, so a token is reported only if its
characters would rarely follow each other like this in ordinary writing, with the false-discovery
rate held over all tokens of a document (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
# Span kinds in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex", "random")

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Encodings by the pattern of tokens that fit them, narrowest first.
ENCODINGS = (
    ("^[0-9]+$", DIGITS),
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + LOWER[:6].upper()),
    ("^[a-z]+$", LOWER),
    ("^[A-Z]+$", LOWER.upper()),
    ("^[A-Za-z]+$", LOWER + LOWER.upper()),
    ("^[a-z0-9]+$", DIGITS + LOWER),
    ("^[A-Z0-9]+$", DIGITS + LOWER.upper()),
    ("^[A-Za-z0-9]+$", DIGITS + LOWER + LOWER.upper()),
    ("", DIGITS + LOWER + LOWER.upper() + "+/_-"),
)
# Elements of an array that are scanned one by one; more are passed over in blocks of as many.
BLOCK = 128
# A test speaks against randomness below this p-value.
REJECT = 0.001
# Share of false discoveries allowed among a document's reported tokens.
FALSE_DISCOVERIES = 0.01
# In ordinary writing, the chance that the next character changes class (lower, upper, digit, sign).
CLASS_CHANGE = 0.2
# Bits that a letter (column) carries after another one (row), a to z, rounded and 9 at most.
# Counted in English, German, French, Spanish, Italian, Dutch and Portuguese text without accents.
LETTER_PAIRS = (
    "65448757576343658343567867 36782877369388479456498969 39584992495589289574599999 "
    "37862887379677389557488989 66455657586452768234667687 37863478299587379455498978 "
    "37872955497574479446388989 28982998398466399464497989 45454559966452467534859796 "
    "27852678484685369859368986 27872875496576369554486978 37752767298477379854479969 "
    "24872889399757339867598989 37433637486785489843568976 75556668686442548345466888 "
    "38773776498488349364498979 59997999699898797787197999 36652758396656379544577977 "
    "47373775396677448742477968 38782885398688379455587967 45564557486443759344877787 "
    "29891899399788389679689999 28862885399785389558598889 46463687398669539762688668 "
    "27674778497644439534577977 27782987289788499886395985"
).split()


def writing_bits(before: str, char: str) -> float:
    """Bits that ``char`` carries after ``before`` in ordinary writing, identifiers and paths included."""

    def kind(c: str) -> str:
        return "digit" if c in DIGITS else "lower" if c in LOWER else "upper" if c.lower() in LOWER else "sign"

    old, new = kind(before), kind(char)
    if old == new:
        bits = -math.log2(1 - CLASS_CHANGE)
    elif (old, new) == ("upper", "lower") or old == "sign":
        bits = 1.0  # Words often follow a sign or begin with a capital.
    else:
        bits = math.log2(3 / CLASS_CHANGE)
    if new in ("lower", "upper") and (old == new or (old, new) == ("upper", "lower")):
        return bits + int(LETTER_PAIRS[LOWER.index(before.lower())][LOWER.index(char.lower())])
    return bits + math.log2({"digit": 10, "sign": 4}.get(new, 26))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blocks(items: Column) -> Column:
    """``items`` cut into arrays of :data:`BLOCK`; scans over two levels stay far from quadratic."""
    starts = F.filter(F.sequence(F.lit(0), F.size(items), F.lit(BLOCK)), lambda i: i < F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i + 1, BLOCK))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda s, x: s + x)


def totals_before(numbers: Column) -> Column:
    """For each of an array of integers, the sum of those before it."""

    def placed(parts: Column) -> Column:
        sums = F.transform(parts, total)
        offsets = bound(sums, lambda all_: F.transform(all_, lambda _, i: total(F.slice(all_, 1, i))))
        return F.zip_with(parts, offsets, lambda part, before: F.struct(part.alias("part"), before.alias("before")))

    def inside(block: Column) -> Column:
        return F.transform(block["part"], lambda _, i: block["before"] + total(F.slice(block["part"], 1, i)))

    return F.flatten(F.transform(bound(bound(numbers, blocks), placed), inside))


def matches(text: Column, pattern: str, kind: str, group: int = 0, shortest: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``(start, kind, end, value)``, in code points.

    ``value`` is the match's ``group``; matches whose value has fewer than ``shortest``
    characters are found and then dropped, so they still hide what they overlap.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text between matches, and after the last one.
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)

    def spans(found: Column) -> Column:
        sizes = F.transform(found["whole"], F.char_length)
        # Every match follows the gap with its number; the last gap follows none.
        steps = F.zip_with(found["gaps"], sizes, lambda gap, size: gap + F.coalesce(size, F.lit(0)))
        ends = F.zip_with(totals_before(steps), steps, lambda before, step: before + step)
        each = F.arrays_zip(F.slice(ends, 1, F.size(sizes)).alias("end"), sizes.alias("size"), found["value"].alias("value"))
        placed = F.transform(
            each,
            lambda m: F.struct(
                (m["end"] - m["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), m["value"].alias("value")
            ),
        )
        return F.filter(placed, lambda s: F.char_length(s["value"]) >= shortest)

    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    parts = F.struct(whole.alias("whole"), value.alias("value"), gaps.alias("gaps"))
    return F.when(text.rlike(pattern), bound(parts, spans)).otherwise(none)


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(z * 1.5976 + z * z * z * 0.070566))


def serial_correlation(places: Column) -> Column:
    """How far neighbouring numbers of an array go together, as the size of a normal score."""
    n = F.size(places).cast("double")

    def score(mean: Column) -> Column:
        squared = F.aggregate(places, F.lit(0.0), lambda s, x: s + x * x) - n * mean * mean
        pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: a * b)
        products = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x)
        return F.abs(products - (n - 1) * mean * mean) / (squared + 1e-9) * F.sqrt(n)

    return bound(F.aggregate(places, F.lit(0.0), lambda s, x: s + x) / n, score)


def battery(token: Column) -> Column:
    """``(random, ordinary)``: whether ``token`` passes as random, and a bound on the chance that
    ordinary writing looks as much like a random string."""
    n = F.char_length(token).cast("double")
    encoding = reduce(
        lambda rest, e: F.when(token.rlike(e[0]), F.lit(e[1])).otherwise(rest),
        reversed(ENCODINGS[:-1]),
        F.lit(ENCODINGS[-1][1]),
    )
    every = ENCODINGS[-1][1]
    table = ",".join(f"{writing_bits(a, b):.2f}" for a in every for b in every)
    bits = F.split(F.lit(table), ",").cast("array<double>")

    def tests(given: Column) -> Column:
        alphabet, chars = given["alphabet"], given["chars"]
        size = F.char_length(alphabet).cast("double")

        # Chi-squared statistic of the character counts, as a normal score (Wilson-Hilferty).
        squares = F.aggregate(
            F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), 2)
        )
        chi2 = squares * size / n - n
        spread = F.lit(2.0 / 9.0) / (size - 1)
        uniform = (F.pow(F.greatest(chi2, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)

        # Runs of one character class; the share of pairs that a random string changes class in.
        classes = F.translate(token, DIGITS + LOWER + LOWER.upper(), "0" * 10 + "a" * 26 + "A" * 26)
        changes = F.char_length(F.regexp_replace(classes, r"(.)(?=\1)", "")).cast("double") - 1
        same = F.aggregate(
            F.array(F.lit("[0-9]"), F.lit("[a-z]"), F.lit("[A-Z]")),
            F.lit(0.0),
            lambda s, c: s + F.pow(F.regexp_count(alphabet, c) / size, 2),
        )
        few_runs = bound(same, lambda q: ((1 - q) * (n - 1) - changes) / F.sqrt((1 - q) * q * (n - 1) + 1e-9))

        # Serial correlation of neighbouring characters' places in the alphabet.
        serial = bound(F.transform(chars, lambda c: F.instr(alphabet, c).cast("double")), serial_correlation)

        random = (
            (normal_tail(uniform) > REJECT) & (normal_tail(few_runs) > REJECT) & (2 * normal_tail(serial) > REJECT)
        )
        # Ordinary writing is seldom much likelier as a random string: by a factor of x with a chance of 1/x at most.
        # The encoding is chosen by the token itself, so the factor is divided by the number of choices.
        codes = F.transform(chars, lambda c: F.instr(F.lit(every), c) - 1)
        pairs = bound(
            codes, lambda all_: F.zip_with(all_, F.slice(all_, 2, F.size(all_)), lambda a, b: F.get(bits, a * len(every) + b))
        )
        written = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
        surplus = written - (n - 1) * F.log2(size) - math.log2(len(ENCODINGS))
        ordinary = F.least(F.pow(F.lit(2.0), -surplus), F.lit(1.0))
        return F.struct(random.alias("random"), ordinary.alias("ordinary"))

    return bound(F.struct(encoding.alias("alphabet"), F.split(token, "").alias("chars")), tests)


def random_tokens(text: Column) -> Column:
    """Spans of long tokens that look random, like :func:`matches`."""
    tested = F.transform(
        # A number alone can't be told from a random one.
        F.filter(matches(text, LONG_TOKEN, "random"), lambda s: s["value"].rlike("[A-Za-z]")),
        lambda s: F.struct(s.alias("span"), battery(s["value"]).alias("test")),
    )

    def limit(chances: Column) -> Column:
        """The largest chance that still counts as a discovery among all of them."""
        # Of equal chances the last has the rank that counts, so a repeated key is found like a single one.
        passing = F.filter(chances, lambda p, i: p <= (i + 1) * FALSE_DISCOVERIES / F.size(chances))
        return F.coalesce(F.array_max(passing), F.lit(-1.0))

    def discoveries(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda t: t["test"]["ordinary"]))
        return bound(
            bound(ranked, limit),
            lambda most: F.transform(
                F.filter(found, lambda t: t["test"]["random"] & (t["test"]["ordinary"] <= most)), lambda t: t["span"]
            ),
        )

    return bound(tested, discoveries)


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``."""

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def outline(block: Column) -> Column:
        edges = F.array_min(F.transform(block, lambda s: s["start"])), F.array_max(F.transform(block, lambda s: s["end"]))
        return F.struct(edges[0].alias("start"), edges[1].alias("end"), block.alias("spans"))

    # Blocks of neighbouring spans are passed over unless the whole block overlaps.
    outlines = F.transform(bound(F.array_sort(others), blocks), outline)
    return bound(
        outlines,
        lambda near: F.filter(
            spans, lambda s: ~F.exists(near, lambda block: overlap(s, block) & F.exists(block["spans"], lambda o: overlap(s, o)))
        ),
    )


def find_secrets(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of every row of ``docs``.

    ``spans`` holds ``(start, kind, end, value)`` ordered by start, then kind; ``kind`` indexes
    :data:`KINDS`, offsets count code points and ``end`` is exclusive.  Spans of different
    patterns may overlap; random tokens are added only where no pattern matched.  A null text
    counts as empty and has no spans; rows are independent, so repeated rows repeat their result.
    Another column can be carried along in place of the id.
    """
    rows = docs.select(carry, F.coalesce("text", F.lit("")).alias("text")).select(
        carry,
        "text",
        F.concat(
            matches(F.col("text"), ASSIGNED, "assign", group=2, shortest=6),
            matches(F.col("text"), ACCESS_KEY, "access"),
            matches(F.col("text"), HEX_RUN, "hex"),
        ).alias("known"),
        random_tokens(F.col("text")).alias("random"),
    )
    fresh = apart_from(F.col("random"), F.col("known"))
    return rows.select(carry, "text", F.array_sort(F.concat("known", fresh)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text``, and what overlaps it, replaced by ``mask``."""
    # Only what follows the last span is carried on: places are counted from there, not from the text's start.
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"), F.col("text").alias("rest"))

    def step(s: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - s["at"], F.lit(0))
        end = F.greatest(s["at"], span["end"])
        return F.struct(
            end.alias("at"),
            F.when(span["start"] >= s["at"], F.concat(s["out"], F.substring(s["rest"], F.lit(1), gap), F.lit(mask)))
            .otherwise(s["out"])
            .alias("out"),
            F.substring(s["rest"], end - s["at"] + 1, F.lit(2**31 - 1)).alias("rest"),
        )

    clean = F.aggregate("spans", state, step, lambda s: F.concat(s["out"], s["rest"]))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    rows = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"), carry="row")
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
