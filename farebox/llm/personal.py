"""Personal data in texts: patterns first, then candidates that labelers agree on.

E-mail and network addresses, payment cards and international phone numbers
that pass their format checks are always reported. Other candidates, such as
local phone numbers, spelled-out addresses and card numbers with a wrong check
digit, are judged by two labelers: a gazetteer of known prefixes and endings,
and words nearby. Nobody labels the candidates by hand: expectation-maximisation
estimates for each kind how reliable each labeler is, from how they agree over
all texts and from the candidates that passed their format checks, and a naive
Bayes classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.spans import blocks, find_spans, labelled, let, listed, none, running, without_overlaps

# Finding a place in a text takes time in proportion to its distance from the start, so
# long texts are looked up in parts of so many characters.
PART = 2000
CANDIDATES = "array<struct<start:int,end:int,kind:string,format:boolean,gazetteer:boolean,context:boolean,spaced:boolean>>"
KINDS = ["email", "ip", "card", "phone"]

# A match starts where its run of characters does, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Weaker forms: an address with its signs spelled out, a phone number without country code.
SPELLED_EMAIL = r"[A-Za-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?[\[(]dot[\])]\x20?|\.)[A-Za-z]{2,}+"
LOCAL_PHONE = r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

# Gazetteers: card issuers' first digits, area codes that exist, common domain endings, addresses in public use.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]|2[3-5])",
    "card": r"^(?:4|5[1-5]|3[47]|35|6011|65)",
    "phone": r"^(?:\+[1-9]|\(?[2-9][0-8][0-9])",
}
CONTEXT = {
    "email": r"(?i)mail|contact|write|kontakt|correo",
    "ip": r"(?i)\bip\b|address|server|host|login",
    "card": r"(?i)card|visa|credit|payment|karte|tarjeta|carte",
    "phone": r"(?i)phone|call|tel\b|mobile|fax|telefon",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int") * (2 - k % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _base(text: Column) -> dict[str, Column]:
    """Spans of each kind that pass their format checks; card candidates are kept apart by the caller."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {
        "email": find_spans(text, EMAIL, "@"),
        "ip": F.filter(find_spans(text, IP), lambda x: F.rlike(x["value"], F.lit(rf"^{part}(?:\.{part}){{3}}$"))),
        "phone": F.filter(find_spans(text, PHONE, "+"), lambda x: F.length(_digits(x["value"])).between(8, 15)),
    }


def with_candidates(documents: DataFrame, text: str, found: str) -> DataFrame:
    """The documents with a column of all base spans and judged candidates.

    The column ``found`` is a struct of the four kinds' base spans and ``weak``,
    the other candidates with their kind and features.
    """
    source = F.coalesce(text, F.lit(""))
    numbers = F.filter(find_spans(source, CARD), lambda x: F.length(_digits(x["value"])).between(16, 19))

    def judged(spans: Column, kind: str, passed: bool) -> Column:
        def features(x: Column, parts: Column) -> Column:
            # The 40 characters before the span, from the part of the text where it starts.
            start = x["start"] % PART
            before = F.get(parts, F.floor(x["start"] / PART).cast("int"))
            around = F.substring(before, F.when(x["start"] < PART, F.greatest(start - 39, F.lit(1))).otherwise(start + 1), F.least(F.lit(40), x["start"]))
            return F.struct(
                x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"), F.lit(passed).alias("format"),
                F.rlike(x["value"], F.lit(KNOWN[kind])).alias("gazetteer"), F.rlike(around, F.lit(CONTEXT[kind])).alias("context"),
                F.rlike(x["value"], F.lit(r"[\x20()-]")).alias("spaced"),
            )

        firsts = F.sequence(F.lit(0), F.length(source), F.lit(PART))
        parts = F.transform(firsts, lambda first: F.substring(source, F.greatest(first - 39, F.lit(1)), F.when(first > 0, PART + 40).otherwise(PART)))
        return F.when(F.size(spans) > 0, let(parts, lambda parts: F.transform(spans, lambda x: features(x, parts)))).otherwise(
            F.array().cast(CANDIDATES)
        )

    def split(numbers: Column) -> Column:
        valid = F.filter(numbers, lambda x: let(_digits(x["value"]), _luhn))
        return F.struct(valid.alias("card"), F.filter(numbers, lambda x: ~let(_digits(x["value"]), _luhn)).alias("number"))

    first = F.struct(*(spans.alias(kind) for kind, spans in _base(source).items()), let(numbers, split).alias("cards"))

    def complete(base: Column) -> Column:
        sure = {kind: base["cards"]["card"] if kind == "card" else base[kind] for kind in KINDS}
        taken = F.concat(*sure.values())
        spelled = F.when(F.rlike(source, F.lit(r"[\[(]at[\])]")), find_spans(source, SPELLED_EMAIL)).otherwise(none())
        others = {"email": spelled, "card": base["cards"]["number"], "phone": find_spans(source, LOCAL_PHONE)}
        weak = F.concat(*(judged(without_overlaps(spans, taken), kind, False) for kind, spans in others.items()))
        strong = F.concat(*(judged(spans, kind, True) for kind, spans in sure.items()))
        return F.struct(*(sure[kind].alias(kind) for kind in KINDS), weak.alias("weak"), strong.alias("strong"))

    return documents.withColumn(found, let(first, complete))


FEATURES = ["kind", "format", "gazetteer", "context", "spaced"]
_FORMAT, _LABELERS, _SPACED = 1, (2, 3), 4


def _rates(counts: dict[tuple, int], belief: dict[tuple, float], feature: int) -> tuple[float, float]:
    """How often a feature holds for personal data and for other candidates."""
    true = sum(n * belief[row] for row, n in counts.items())
    false = sum(counts.values()) - true
    hits = sum(n * belief[row] for row, n in counts.items() if row[feature])
    alarms = sum(n * (1 - belief[row]) for row, n in counts.items() if row[feature])
    return (1 + hits) / (2 + true), (1 + alarms) / (2 + false)


def _labeler_rates(counts: dict[tuple, int], belief: dict[tuple, float]) -> list[tuple[float, float]]:
    """Hit and false-alarm rate of each labeler; a vote always speaks for a candidate, so it is at least twice as likely for personal data."""
    return [(hit, min(alarm, hit / 2)) for hit, alarm in (_rates(counts, belief, k) for k in _LABELERS)]


def _probability(share: float, votes: list[bool], rates: list[tuple[float, float]]) -> float:
    yes = share * prod(hit if vote else 1 - hit for vote, (hit, _) in zip(votes, rates))
    no = (1 - share) * prod(alarm if vote else 1 - alarm for vote, (_, alarm) in zip(votes, rates))
    return yes / (yes + no)


def _share(weak: dict[tuple, int], belief: dict[tuple, float]) -> float:
    """Share of personal data, drawn so little towards one half that a single candidate can pass."""
    return (0.1 + sum(n * belief[row] for row, n in weak.items())) / (0.2 + sum(weak.values()))


def _of_kinds(counts: dict[tuple, int]) -> list[tuple[dict[tuple, int], dict[tuple, int]]]:
    """For each kind all its counts, and those of candidates that fail the format check."""
    kinds = [{row: n for row, n in counts.items() if row[0] == kind} for kind in sorted({row[0] for row in counts})]
    return [(own, {row: n for row, n in own.items() if not row[_FORMAT]}) for own in kinds]


def estimate_reliability(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that candidates with each combination of features are personal data.

    Candidates that pass the format check count as personal data. The votes of
    the other labelers are treated as independent given the truth. Their hit
    and false-alarm rates start out better than chance and are re-estimated,
    for each kind alone, from the probabilities they lead to.
    """
    belief = {row: 1.0 for row in counts}
    for own, weak in _of_kinds(counts):
        rates, share = [(0.8, 0.2)] * len(_LABELERS), 0.5
        for _ in range(rounds):
            belief |= {row: _probability(share, [row[k] for k in _LABELERS], rates) for row in weak}
            rates, share = _labeler_rates(own, belief), _share(weak, belief)
    return belief


def train_span_classifier(counts: dict[tuple, int], threshold: float = 0.9) -> set[tuple]:
    """Combinations of features that a naive Bayes classifier of each kind accepts.

    It is trained on the estimated probabilities. Spacing is learned from the
    candidates that fail the format check, as the others are written differently.
    """
    belief = estimate_reliability(counts)
    accepted = {row for row in counts if row[_FORMAT]}
    for own, weak in _of_kinds(counts):
        rates, share = [*_labeler_rates(own, belief), _rates(weak, belief, _SPACED)], _share(weak, belief)
        accepted |= {row for row in weak if _probability(share, [row[k] for k in (*_LABELERS, _SPACED)], rates) >= threshold}
    return accepted


def learn_labels(documents: DataFrame) -> set[tuple]:
    """Fit the labelers and the classifier on the candidates of all texts.

    Only the counts of each combination of features, at most 64, are collected.
    """
    found = with_candidates(documents.select("text"), "text", "found").select(F.explode(F.concat("found.weak", "found.strong")).alias("x"))
    rows = found.groupBy(*(F.col(f"x.{name}").alias(name) for name in FEATURES)).count().collect()
    return train_span_classifier({tuple(row)[:5]: row["count"] for row in rows})


def _accepted(weak: Column, kind: str, accepted: set[tuple]) -> Column:
    def fits(x: Column) -> Column:
        tests = [F.lit(False)]
        for row in sorted(row for row in accepted if row[0] == kind and not row[1]):
            test = x["kind"] == kind
            for name, value in zip(FEATURES[2:], row[2:]):
                test &= x[name] == F.lit(value)
            tests.append(test)
        either = tests[0]
        for test in tests[1:]:
            either |= test
        return either

    return F.filter(weak, fits)


def _all_spans(found: Column, accepted: set[tuple]) -> Column:
    parts = [labelled(found[kind], kind, order) for order, kind in enumerate(KINDS)]
    parts += [labelled(_accepted(found["weak"], kind, accepted), kind, order) for order, kind in enumerate(KINDS)]
    return F.concat(*parts)


def _by_kind(spans: Column) -> Column:
    def key(x: Column) -> Column:
        return F.struct(x["order"].alias("order"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))

    return F.array_sort(F.transform(spans, key))


def find_personal_data(documents: DataFrame, accepted: set[tuple] | None = None) -> DataFrame:
    """Personal data of every text: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``spans`` lists all findings as kind:start:end in order of kind and start;
    the counts and the hash of the same list cover those that pass their format
    checks. Null texts count as empty and every row gives one row.
    """
    accepted = learn_labels(documents) if accepted is None else accepted
    rows = with_candidates(documents.select(F.col("doc_id").cast("long"), "text"), "text", "found").select("doc_id", "found")
    found = F.col("found")
    counts = [F.size(found[kind]).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.concat(*(labelled(found[kind], kind, order) for order, kind in enumerate(KINDS)))
    return rows.select("doc_id", *counts, F.sha2(listed(_by_kind(base)), 256).alias("base_sha256"), listed(_by_kind(_all_spans(found, accepted))).alias("spans"))


def redact(text: Column, found: Column, accepted: set[tuple]) -> Column:
    """The text with each finding replaced by its kind in brackets.

    Of findings that overlap, the first counts and the others only lengthen it.
    """

    def replaced(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda x: x["end"]), 0, lambda a, b: F.greatest(a, b))
        before = F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(spans))
        placed = F.zip_with(spans, before, lambda x, done: F.struct(done.alias("done"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))

        def block(spans: Column) -> Column:
            # Places are looked up in the text of the block alone.
            first, last = F.get(spans, F.lit(0))["done"], F.array_max(F.transform(spans, lambda x: F.greatest(x["start"], x["done"])))

            def pieces(part: Column) -> Column:
                def piece(x: Column) -> Column:
                    kept = F.substring(part, x["done"] - first + 1, x["start"] - x["done"])
                    return F.when(x["start"] >= x["done"], F.concat(kept, F.lit("["), x["kind"], F.lit("]"))).otherwise("")

                return F.array_join(F.transform(spans, piece), "")

            return let(F.substring(text, first + 1, last - first), pieces)

        rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks(placed), block), ""), rest)

    spans = F.array_sort(_all_spans(found, accepted))
    return F.when(F.size(spans) > 0, let(spans, replaced)).otherwise(text)
