"""Quality rules learned from labelled documents, as conditions on text statistics.

Sequential covering grows one rule after the other: it adds the threshold that
best separates the bad documents still uncovered, then drops thresholds again
while other labelled documents speak for it. The result is an ordered list of
conditions that can be read, stored and applied as a Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("word_length", "symbol_share", "repeated_lines", "repeated_words", "n_words")
CUTS = 8
MOST_RULES = 8
# A rule is kept only if at least this share of the documents it catches is bad.
LEAST_PRECISION = 0.9


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with `value` computed once."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more."""
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at"))))

    def repeated(s: Column) -> Column:
        return F.sort_array(F.transform(F.filter(s, lambda x, i: (
            F.get(s, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(s, i + 1)["hash"].eqNullSafe(x["hash"]))),
            lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0), lambda total, n: total + n)

    return _let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_let(windows(w), lambda s: _let(repeated(s), covered))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with counts of words, word characters, symbols and repetitions.

    Words are separated by ASCII white space; null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = _let(words, lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated")))
    return (docs.select(
        "doc_id", counts.alias("counts"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
        .select("doc_id", F.col("counts.words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                F.col("counts.repeated").cast("long").alias("n_repeat_words")))


def with_measures(statistics: DataFrame) -> DataFrame:
    """Add the measures that rules put thresholds on."""
    words = F.greatest("n_words", F.lit(1))
    return (statistics.withColumn("word_length", F.col("word_chars") / words)
            .withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
            .withColumn("repeated_lines", F.col("n_dup_lines") / words)
            .withColumn("repeated_words", F.col("n_repeat_words") / words))


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    value: float

    def condition(self) -> Column:
        return F.col(self.measure) > self.value if self.above else F.col(self.measure) <= self.value


Rule = tuple[Threshold, ...]


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that a document fulfils, from 1; null if none."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        fulfilled = F.lit(True)
        for threshold in rule:
            fulfilled = fulfilled & threshold.condition()
        number = F.when(fulfilled, i).otherwise(number)
    return number


@dataclass(frozen=True)
class Cell:
    """Labelled documents that lie between the same thresholds."""

    bins: dict[str, int]
    bad: tuple[int, int]  # for growing, for pruning
    good: tuple[int, int]


def learn_rules(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that catch documents of quality 0.

    All labelled documents count. They are summed up by thresholds first, so
    that at most (CUTS + 1) ** 5 cells are looked at, however many documents
    there are. Rows without doc_id or quality teach nothing; without bad
    documents there is no rule.
    """
    labelled = measured.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    found = labelled.agg(*(F.percentile_approx(m, [i / (CUTS + 1) for i in range(1, CUTS + 1)], 1000).alias(m)
                           for m in MEASURES)).first()
    cuts = {m: sorted(set(found[m] or [])) for m in MEASURES}
    bins = [sum((F.when(F.col(m) > c, 1).otherwise(0) for c in cuts[m]), F.lit(0)).alias(m) for m in MEASURES]
    prune = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).cast("int").alias("prune")
    cells: dict[tuple, list[list[int]]] = {}
    for row in labelled.select(*bins, prune, "quality").groupBy(*MEASURES, "prune", "quality").count().collect():
        kind = cells.setdefault(tuple(row[m] for m in MEASURES), [[0, 0], [0, 0]])
        kind[int(row["quality"] > 0)][row["prune"]] += row["count"]
    return cover([Cell(dict(zip(MEASURES, k, strict=True)), tuple(bad), tuple(good)) for k, (bad, good) in cells.items()], cuts)


def cover(cells: list[Cell], cuts: dict[str, list[float]]) -> list[Rule]:
    """Grow and prune rules until no precise one is left."""
    options = [(m, above, i) for m in MEASURES for i in range(len(cuts[m])) for above in (True, False)]

    def caught(cells: list[Cell], rule: list[tuple]) -> list[Cell]:
        return [c for c in cells if all((c.bins[m] > i) == above for m, above, i in rule)]

    def total(cells: list[Cell], part: int) -> tuple[int, int]:
        return sum(c.bad[part] for c in cells), sum(c.good[part] for c in cells)

    def precision(rule: list[tuple]) -> float:
        bad, good = total(caught(cells, rule), 1)
        return (bad + 1) / (bad + good + 2)

    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule, inside = [], cells
        while True:
            bad, good = total(inside, 0)
            if not bad or not good:
                break

            def gain(option: tuple, inside: list[Cell] = inside, before: float = math.log2(bad / (bad + good))) -> float:
                p, n = total(caught(inside, [option]), 0)
                return p * (math.log2(p / (p + n)) - before) if p else 0.0

            best = max(options, key=gain)
            if gain(best) <= 1e-9:
                break
            rule, inside = [*rule, best], caught(inside, [best])
        while len(rule) > 1 and precision(rule[:-1]) >= precision(rule):
            rule = rule[:-1]
        bad, good = (a + b for a, b in zip(total(caught(cells, rule), 0), total(caught(cells, rule), 1), strict=True))
        if not rule or bad < LEAST_PRECISION * (bad + good) or not bad:
            break
        rules.append(tuple(Threshold(m, above, float(cuts[m][i])) for m, above, i in rule))
        gone = {id(c) for c in caught(cells, rule)}
        cells = [c for c in cells if id(c) not in gone]
    return rules
