"""Personal data in text: patterns propose spans, checksums confirm them, and nearby words score them.

SQL functions only, and no shuffle. Patterns are possessive and start only where a run of their
characters starts, so that matching takes linear time and constant stack on any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from feedtide.llm.corpus import let, text_or_empty

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.2


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Matches are leftmost and don't overlap; one that fails ``confirms`` is dropped.

    A confirmed span starts at ``score``. It gains `SUPPORT` if a ``supporting`` word stands within
    `CONTEXT_CHARACTERS` of it, and loses `DOUBT` for a ``doubting`` one. The context ends at the next match.
    ``needs`` is a cheap pattern that every confirmed match holds; a text without it is spared the search.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    needs: str = ""


def passes_luhn(match: Column) -> Column:
    """Whether the match has 13 to 19 digits whose Luhn sum is a multiple of ten."""

    def checksum(digits: Column) -> Column:
        doubled = transform(reverse(digits), lambda digit, n: digit * (1 + n % 2))
        return aggregate(
            doubled,
            lit(0),
            lambda total, term: total + when(term > 9, term - 9).otherwise(term),
        )

    return when(
        _count_digits(match).between(13, 19), checksum(_extract_digits(match)) % 10 == 0
    ).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Whether the match is an IBAN by ISO 7064: with its first four characters moved last, it leaves 1."""

    def step(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), step) == 1
    )


def passes_routing_check(match: Column) -> Column:
    """Whether nine digits, weighted 3, 7, 1 in turn, add up to a multiple of ten, as a US bank's do."""
    terms = transform(
        _extract_digits(match), lambda digit, n: digit * lit([3, 7, 1])[n % 3]
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def has_byte_parts(match: Column) -> Column:
    """Whether every dotted part is at most 255."""
    return forall(
        split(match, r"\."), lambda part: (part.try_cast("int") <= 255).eqNullSafe(True)
    )


def has_phone_length(match: Column) -> Column:
    """Whether the match has the 9 to 15 digits of an international number."""
    return _count_digits(match).between(9, 15)


def is_issued_ssn(match: Column) -> Column:
    """Whether no group of a US social security number lies in a range that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def looks_generated(match: Column) -> Column:
    """Whether letters and digits alternate and vary as in a random key, unlike in a word or a placeholder."""
    changes = regexp_count(match, lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"))
    return (changes >= 3) & (size(array_distinct(split(match, ""))) >= 10)


_DIGIT_PATTERN = "[0-9]"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The first five pass the default threshold on their form alone; the others need a supporting word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supporting=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        has_byte_parts,
        supporting=("ip", "address", "host", "client", "server"),
        doubting=("version", "release", "build", "section"),
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        0.8,
        passes_luhn,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubting=("isbn", "imei", "order", "tracking", "serial"),
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        has_phone_length,
        supporting=_PHONE_CONTEXT_WORDS,
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.85,
        passes_mod_97,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        is_issued_ssn,
        supporting=("ssn", "social security"),
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        0.3,
        passes_routing_check,
        supporting=("routing", "aba"),
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.35,
        supporting=_PHONE_CONTEXT_WORDS,
        needs=_DIGIT_PATTERN,
    ),
    Recognizer(
        "credential",
        r"(?<![\w+/-])[\w+/-]{20,512}+(?![\w+/-])={0,2}",
        0.3,
        looks_generated,
        supporting=(
            "token",
            "access_token",
            "secret",
            "client_secret",
            "password",
            "key",
            "api_key",
            "bearer",
        ),
        doubting=("commit", "checksum", "digest", "public"),
        needs=_DIGIT_PATTERN,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii``: the spans of each whole ``text`` that score at least ``min_score``, as `SPANS_TYPE`.

    Offsets count code points from 0, and ``end`` is exclusive. Spans come by recognizer, then by
    start; those of different kinds may overlap. A null or empty text has none. Every row is judged
    alone, so repeated rows stay, and an empty table stays empty. A given ``pii`` column is replaced.
    """
    needs = sorted({recognizer.needs for recognizer in recognizers})

    def search(text: Column, holds: Column) -> Column:
        none = array().cast(SPANS_TYPE)
        spans = (
            when(holds[needs.index(each.needs)], _find_spans(text, each)).otherwise(
                none
            )
            for each in recognizers
        )
        return concat(*spans)

    found = let(
        text_or_empty(),
        lambda text: let(
            array(*map(text.rlike, needs)), lambda holds: search(text, holds)
        ),
    )
    return docs.withColumn(
        "pii", F.filter(found, lambda span: span["score"] >= min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """As `find_pii`, and replace each span of ``text`` by its kind, like ``<email>``. A null text stays null.

    Overlapping spans go together, under the kind of the one that starts first and reaches furthest.
    """

    def rewrite(characters: Column, spans: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to(span: Column, n: Column) -> Column:
            done = coalesce(get(reach, n - 1), lit(0))
            return when(
                span["start"] >= done,
                format_string("%s<%s>", between(done, span["start"]), span["kind"]),
            )

        rest = between(element_at(reach, -1), size(characters))
        return concat(array_join(transform(spans, up_to), ""), rest)

    def redacted(spans: Column) -> Column:
        characters = split("text", "")
        reach = _scan(spans["end"], greatest)
        return let(
            struct(characters.alias("a"), reach.alias("b")),
            lambda both: rewrite(both["a"], spans, both["b"]),
        )

    by_start = sort_array(
        transform("pii", lambda s: struct(s["start"], -s["end"], s.alias("span")))
    )["span"]
    found = find_pii(docs, recognizers, min_score)
    return found.withColumn(
        "text", when(size("pii") > 0, let(by_start, redacted)).otherwise(col("text"))
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """One recognizer's confirmed spans. Matches alternate with the gaps between them, which gives the offsets."""

    def locate(matches: Column, gaps: Column) -> Column:
        def span(end: Column, n: Column) -> Column:
            reach = lit(CONTEXT_CHARACTERS)
            context = concat_ws("\n", right(gaps[n], reach), left(gaps[n + 1], reach))
            found = struct(
                lit(recognizer.kind),
                end - length(matches[n]),
                end,
                _score_context(context, recognizer),
            )
            return (
                when(recognizer.confirms(matches[n]), found)
                if recognizer.confirms
                else found
            )

        strides = transform(matches, lambda match, n: length(gaps[n]) + length(match))
        spans = transform(_scan(strides, lambda a, b: a + b), span)
        return F.filter(spans, lambda found: found.isNotNull()).cast(SPANS_TYPE)

    def locate_any(matches: Column) -> Column:
        located = let(
            split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(size(matches) > 0, located).otherwise(array().cast(SPANS_TYPE))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_any)


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    score = lit(recognizer.score)
    for words, change in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if words:
            choices = "|".join(rf"\Q{word}\E" for word in words)
            score += context.rlike(rf"(?iU)\b(?:{choices})\b").cast("int") * change
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of a non-empty array, by doubling; appending to an array would take quadratic time."""

    def widen(totals: Column, level: Column) -> Column:
        back = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda own, n: when(n >= back, combine(own, totals[n - back])).otherwise(
                own
            ),
        )

    return let(
        values.cast("array<int>"),
        lambda start: aggregate(
            sequence(lit(0), log2(size(start)).cast("int")), start, widen
        ),
    )


def _count_digits(match: Column) -> Column:
    return length(regexp_replace(match, "[^0-9]", ""))


def _extract_digits(match: Column) -> Column:
    return regexp_extract_all(match, lit("[0-9]"), 0).cast("array<int>")
