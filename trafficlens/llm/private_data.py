"""Personal data in texts: fixed patterns for common kinds, and a classifier for secrets learnt from weak votes.

E-mail and IP addresses, card and phone numbers are found by pattern and check
rule.  Other long tokens with digits, and short ones after a word like "password",
may be keys or passwords, or just numbers.
Four labelers vote on each: the shape of the token, a list of words before it,
the punctuation before it, and how mixed its characters are.  Nobody labels
anything: expectation maximisation estimates how reliable each vote is from how
they agree over the whole corpus, and its verdicts train the final classifier.
It has few distinct inputs, so it is applied as a list of accepted ones.

Everything that touches texts is built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root

#: Where a run of characters begins, or where the last match ended: keeps long runs from being tried at every place.
_RUN = r"(?:\G|(?<![%s]))"
PATTERNS = {
    "email": _RUN % "A-Za-z0-9._%+-" + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN % "0-9" + r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap sign that a text can have a match at all.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
SECRET_WORDS = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "passport", "iban")
#: After such a word, tokens may also be short, in groups of four like an IBAN, or have punctuation inside.
_AFTER_WORD = (r"(?<![A-Za-z0-9])(?=[A-Za-z_/+=!@#$%^*-]{0,64}[0-9])(?<=(?i:" + "|".join(SECRET_WORDS) + r")[^A-Za-z0-9]{1,5})"
               r"(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
               r"|[A-Za-z0-9][A-Za-z0-9_/+=!@#$%^*-]{4,}(?<=[A-Za-z0-9=!#$%*]))")
SECRET = _AFTER_WORD + "|" + _RUN % "A-Za-z0-9" + r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"

_MARK = "\x01"


def _parts(text: Column, pattern: str, sign: str | None) -> Column:
    """The text cut around the matches of a pattern, so that every second part is one; null without any."""
    possible = text.contains(sign) if sign else text.rlike("[0-9]")
    return F.when(possible & text.rlike(pattern), F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1))


def _starts(lengths: Column) -> Column:
    """Where each part begins, from the lengths of all parts.

    An array that grows is copied at every step.  So the sums are made in rows
    of about the square root of all parts, each going on from the last one.
    """
    width = F.ceil(F.sqrt(F.size(lengths))).cast("int")
    rows = F.transform(F.sequence(F.lit(0), width - 1), lambda r: F.slice(lengths, r * width + 1, width))

    def add_row(sums: Column, row: Column) -> Column:
        begin = F.element_at(F.element_at(sums, -1), -1)
        return F.concat(sums, F.array(F.aggregate(row, F.array(begin), lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))))

    sums = F.aggregate(rows, F.array(F.array(F.lit(0))), add_row)
    return F.flatten(F.transform(sums, lambda row: F.slice(row, 1, F.size(row) - 1)))


def _spans(parts: Column, starts: Column) -> Column:
    """The matches among the parts: start, end, value, and up to 20 characters before it."""
    def span(i: Column) -> Column:
        value, start = F.get(parts, i), F.get(starts, i)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                        F.substring(F.get(parts, i - 1), -20, 20).alias("before"))

    return F.coalesce(F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), span),
                      F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), F.call_function("luhn_check", _digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    """(kind, start, end) of the matches in column ``kind`` that pass its check."""
    return F.transform(F.filter(F.col(kind), lambda s: _valid(kind, s)),
                       lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _votes(span: Column) -> list[Column]:
    """Votes of the labelers that a token is a secret."""
    value, before = span["value"], span["before"]
    return [
        value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$") | (value.rlike("[a-z]") & value.rlike("[A-Z]") & (F.length(value) >= 20)),
        before.rlike(r"(?i)(?:^|[^a-z])(?:" + "|".join(SECRET_WORDS) + r")[^A-Za-z0-9]*$"),
        before.rlike(r"[=:][\x20]?[\"']?$"),
        F.length(F.regexp_replace(value, "[0-9]+|[A-Za-z]+", "x")) >= 5,
    ]


def _pattern_code(span: Column) -> Column:
    """One number for all that the classifier looks at: four votes, whether there are letters, and the length in eights."""
    code = F.when(span["value"].rlike("[A-Za-z]"), 16).otherwise(0) + 32 * F.least(F.floor(F.length(span["value"]) / 8), F.lit(7))
    for bit, vote in enumerate(_votes(span)):
        code = code + F.when(vote, 1 << bit).otherwise(0)
    return code.cast("int")


def estimate_votes(counts: dict[int, int], rounds: int = 60) -> dict[int, float]:
    """Probability that tokens with a vote pattern are secrets, by expectation maximisation.

    ``counts`` has the number of tokens for each pattern code.  Votes are taken
    as independent given the truth, and better than chance to begin with.
    """
    share, rates = 0.5, [[0.2] * 4, [0.7] * 4]
    truth: dict[int, float] = {}
    for _ in range(rounds):
        for code in counts:
            odds = [1 - share, share]
            for y in (0, 1):
                for bit in range(4):
                    odds[y] *= rates[y][bit] if code >> bit & 1 else 1 - rates[y][bit]
            truth[code] = odds[1] / sum(odds)
        total = sum(counts.values())
        share = (1 + sum(n * truth[c] for c, n in counts.items())) / (2 + total)
        for y in (0, 1):
            weight = {c: n * (truth[c] if y else 1 - truth[c]) for c, n in counts.items()}
            rates[y] = [(1 + sum(w for c, w in weight.items() if c >> bit & 1)) / (2 + sum(weight.values())) for bit in range(4)]
    return truth


def accepted_patterns(counts: dict[int, int]) -> list[int]:
    """Pattern codes that the final classifier takes for secrets.

    A naive Bayes classifier over votes, letters and length, trained on the
    estimated truth.  A token needs two votes at least.
    """
    truth = estimate_votes(counts)
    weight = [sum(n * (truth[c] if y else 1 - truth[c]) for c, n in counts.items()) for y in (0, 1)]
    parts = [lambda c, b=b: c >> b & 1 for b in range(5)] + [lambda c: c >> 5]

    def log_odds(code: int) -> float:
        total = math.log((weight[1] + 1) / (weight[0] + 1))
        for part in parts:
            same = [sum(n * (truth[c] if y else 1 - truth[c]) for c, n in counts.items() if part(c) == part(code)) for y in (0, 1)]
            total += math.log((same[1] + 1) / (weight[1] + 2)) - math.log((same[0] + 1) / (weight[0] + 2))
        return total

    return [c for c in counts if (c & 15).bit_count() >= 2 and log_odds(c) > 0]


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``base`` and ``secrets``, arrays of (kind, start, end) in code points, end exclusive.

    ``base`` has e-mail and IP addresses, card and phone numbers in this order
    and by start; a match that fails its check is dropped.  ``secrets`` has
    what the classifier adds outside of them.  Null and empty texts have
    neither.  Repeated rows and null ids are kept as they are.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    text = F.when(text.contains(_MARK), F.translate(text, _MARK, "\x02")).otherwise(text)
    found = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    patterns = {kind: (pattern, SIGNS[kind]) for kind, pattern in PATTERNS.items()} | {"tokens": (SECRET, None)}
    found = found.select("id", *[_parts(F.col("text"), *how).alias(kind) for kind, how in patterns.items()])
    found = found.select("*", *[F.transform(kind, F.length).alias(f"{kind}_lengths") for kind in patterns])
    found = found.select("id", *patterns, *[_starts(F.col(f"{kind}_lengths")).alias(f"{kind}_starts") for kind in patterns])
    found = found.select("id", *[_spans(F.col(kind), F.col(f"{kind}_starts")).alias(kind) for kind in patterns])
    found = found.select("id", F.concat(*map(_checked, PATTERNS)).alias("base"), "tokens")
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    found = found.select("id", "base", F.transform(free, lambda t: F.struct(
        _pattern_code(t).alias("code"), t["start"].alias("start"), t["end"].alias("end"))).alias("tokens")).checkpoint()

    votes = found.select(F.explode("tokens.code").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    accepted = accepted_patterns({r["code"]: r["n"] for r in votes.collect()})  # at most 256 codes
    is_secret = (lambda t: t["code"].isin(accepted)) if accepted else (lambda t: F.lit(False))
    secrets = F.transform(F.filter("tokens", is_secret), lambda t: F.struct(
        F.lit("secret").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return found.select(F.col("id").alias(id_col), "base", secrets.alias("secrets"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
