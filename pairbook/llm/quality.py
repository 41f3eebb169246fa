"""Quality rules learned from labelled documents as an ordered decision list.

Text statistics are built-in expressions. Every labelled document falls into
one cell of a small grid of thresholds, and the counts of good and bad
documents per cell are all that learning sees, whatever the number of rows.
Sequential covering then grows one conjunction of thresholds at a time on half
of the labels, prunes it on the other half, and removes what it covers. New
thresholds are then set for what is left, until no more rules are found. The
rules come out as one conditional expression that Spark evaluates in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairbook.llm.labelled import labelled_texts
from pairbook.llm.storage import stored

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What rules may test; each is defined for every document.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "double(n_dup_lines)",
}
QUANTILES = [0.02, 0.1, 0.5, 0.8, 0.9, 0.97]
#: Quantiles of good and of bad rows, dense at both ends; those that set bad rows apart best become thresholds too.
ENDS = [0.0, 0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.25]
FINE = [*ENDS, 0.5, *(1 - q for q in reversed(ENDS))]
BEST = 2  # such thresholds per feature and direction
#: Bits of evidence on the pruning half, one for each halving of the odds that a rule found there is chance.
EVIDENCE = 10
LABELLED_TEXTS = 50_000


def with_statistics(rows: DataFrame, text: str) -> DataFrame:
    """Add the columns of `STATISTICS` for the column `text`; null counts as empty.

    Words are runs of other characters than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in five-word windows that the text has twice or more.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    spaced = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), "\t\n\x0b\f\r", plain)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(plain, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda i: F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(WINDOW)))
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window)
    # Most texts repeat no window; only the others are sorted. Equal windows are neighbours then.
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    near = lambda k: F.get(F.col("_sorted"), k)["hash"]
    repeated = F.filter("_sorted", lambda w, k: (w["hash"] == near(k - 1)) | (w["hash"] == near(k + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["start"])),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda s, start: F.struct(
            (s["words"] + F.least(F.lit(WINDOW), start - s["last"])).alias("words"), start.alias("last")
        ),
        lambda s: s["words"],
    )
    return (
        rows.withColumns({"_words": words, "_lines": lines})
        .withColumn("_letters", F.array_join("_words", ""))
        .withColumn("_windows", F.when(F.size("_words") >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_sorted", F.when(has_repeats, F.sort_array(pairs)))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length("_letters").cast("long"),
                "n_symbols": (F.length("_letters") - F.length(F.regexp_replace("_letters", SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            }
        )
        .drop("_words", "_lines", "_letters", "_windows", "_sorted")
    )


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, above, threshold) tests that marks a document as bad."""

    tests: tuple[tuple[str, bool, float], ...]

    def condition(self) -> Column:
        result = F.lit(True)
        for feature, above, threshold in self.tests:
            value = F.expr(FEATURES[feature])
            result = result & (value > threshold if above else value <= threshold)
        return result

    def __str__(self) -> str:
        return " and ".join(f"{f} {'>' if above else '<='} {t:g}" for f, above, t in self.tests)


def _gain(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Bits by which covered rows are more surely bad than at `share`, over all bad ones."""
    return bad * (np.log2(np.maximum(bad, 1) / np.maximum(bad + good, 1)) - np.log2(share))


def _pruning() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0


def choose_thresholds(labelled: DataFrame, label: str) -> dict[str, list[float]]:
    """Per feature `QUANTILES` of all rows, and the `BEST` of the `FINE` ones in either direction.

    The latter are chosen by the half of the labels on which rules grow.
    """
    value = {name: F.expr(feature) for name, feature in FEATURES.items()}
    at = lambda column, quantiles: F.percentile_approx(column, quantiles, 10_000)
    of = lambda name, good: at(F.when(F.col(label).cast("int") == good, value[name]), FINE)
    cuts = labelled.agg(
        *(at(value[name], QUANTILES).alias(name) for name in FEATURES),
        *(of(name, good).alias(f"{name}_{good}") for name in FEATURES for good in (0, 1)),
    ).first()
    fine = {name: sorted({*(cuts[f"{name}_0"] or []), *(cuts[f"{name}_1"] or [])}) for name in FEATURES}
    below = lambda name: F.size(F.filter(F.lit(fine[name]), lambda cut: cut < value[name]))
    passed = [F.struct(F.lit(name).alias("feature"), below(name).alias("bin")) for name in FEATURES if fine[name]]
    if not passed:
        return {name: [] for name in FEATURES}
    each = labelled.where(~_pruning()).select(F.explode(F.array(*passed)).alias("at"), F.col(label).cast("int").alias("good"))
    counts = {name: np.zeros((2, len(fine[name]) + 1), dtype=np.int64) for name in FEATURES}
    for row in each.groupBy("at.feature", "at.bin", "good").count().collect():
        counts[row["feature"]][row["good"], row["bin"]] = row["count"]
    thresholds = {}
    for name, (bad, good) in counts.items():
        chosen = set(cuts[name] or [])
        if bad.sum():
            share = bad.sum() / (bad.sum() + good.sum())
            up_to = bad.cumsum()[:-1], good.cumsum()[:-1]
            for covered in (up_to, (bad.sum() - up_to[0], good.sum() - up_to[1])):
                gains = _gain(*covered, share)
                chosen |= {fine[name][i] for i in np.argsort(-gains, kind="stable")[:BEST] if gains[i] > 0}
        thresholds[name] = sorted(chosen)
    return thresholds


def label_grid(labelled: DataFrame, label: str) -> tuple[dict[str, list[float]], np.ndarray]:
    """Thresholds per feature, and the counts of every occupied cell.

    A row of the array holds a cell's bin per feature, whether it belongs to
    the pruning half, its label and its count. There are at most
    (thresholds + 1) ** features * 4 rows, however many documents are labelled.
    """
    thresholds = choose_thresholds(labelled, label)
    bins = [
        sum(((F.expr(value) > cut).cast("int") for cut in thresholds[name]), F.lit(0)).alias(name) for name, value in FEATURES.items()
    ]
    cells = labelled.select(*bins, _pruning().cast("int").alias("pruning"), F.col(label).cast("int").alias("good"))
    counts = cells.groupBy(*FEATURES, "pruning", "good").count().collect()
    return thresholds, np.array([tuple(row) for row in counts], dtype=np.int64).reshape(-1, len(FEATURES) + 3)


def learn_rules(labelled: DataFrame, label: str, min_precision: float = 0.9, min_covered: int = 3) -> list[Rule]:
    """Rules for bad documents (`label` 0), in the order in which they were found.

    `labelled` has the columns of `STATISTICS`, ``doc_id`` and `label`; rows
    without a label and those that fail the base checks are ignored. A rule
    stays if at least `min_precision` of the labelled documents that it covers
    are bad and it covers `min_covered` of them. Without bad labels there are
    no rules.
    """
    left = labelled.where(F.col(label).isNotNull() & ~base_failed())
    rules: list[Rule] = []
    while True:
        found, bad_left = _cover(*label_grid(left, label), min_precision, min_covered, bool(rules))
        rules += found
        if not found or not bad_left:
            return rules
        for rule in found:
            left = left.where(~rule.condition())


def _cover(
    thresholds: dict[str, list[float]], cells: np.ndarray, min_precision: float, min_covered: int, doubtful: bool
) -> tuple[list[Rule], int]:
    """Rules over the cells, and the number of bad documents that they leave.

    A candidate that fails is set aside: its bad documents start no other one.
    From then on, or if `doubtful` from the start, what is left may be chance,
    so a rule needs `EVIDENCE` from the pruning half as well.
    """
    bins, pruning, good, count = cells[:, :-3], cells[:, -3] == 1, cells[:, -2] == 1, cells[:, -1]
    tests = {
        (name, above, cut): (bins[:, k] > i) == above
        for k, name in enumerate(FEATURES)
        for i, cut in enumerate(thresholds[name])
        for above in (True, False)
    }

    def meets(chosen: list) -> np.ndarray:
        return np.logical_and.reduce([np.ones(len(cells), dtype=bool), *(tests[test] for test in chosen)])

    def covered(chosen: list, among: np.ndarray) -> tuple[int, int]:
        """Bad and good documents that meet all chosen tests."""
        mask = among & meets(chosen)
        return int(count[mask & ~good].sum()), int(count[mask & good].sum())

    def holds(chosen: list) -> bool:
        bad, fine = covered(chosen, left)
        if bad < min_covered or bad < min_precision * (bad + fine):
            return False
        all_bad, all_fine = covered([], left & pruning)
        bad, fine = covered(chosen, left & pruning)
        sure = bad and bad >= min_precision * (bad + fine) and _gain(bad, fine, all_bad / (all_bad + all_fine)) >= EVIDENCE
        return bool(sure) or not doubtful or not all_fine

    rules: list[Rule] = []
    left, aside = np.ones(len(cells), dtype=bool), np.zeros(len(cells), dtype=bool)
    while True:
        growing = left & ~pruning & ~aside
        grown: list = []
        bad, fine = covered(grown, growing)
        while fine and bad:
            share = bad / (bad + fine)
            gains = {test: float(_gain(*covered([*grown, test], growing), share)) for test in tests}
            best = max(gains, key=gains.get, default=None)
            if best is None or gains[best] <= 1e-9:
                break
            grown.append(best)
            bad, fine = covered(grown, growing)
        if not grown:
            return rules, covered([], left)[0]

        def worth(length: int) -> float:
            b, g = covered(grown[:length], left & pruning)
            return (b - g) / (b + g) if b + g else -1.0

        pruned = grown[: max(range(1, len(grown) + 1), key=lambda n: (worth(n), -n))]
        chosen = next((rule for rule in (pruned, grown) if holds(rule)), None)
        if chosen is None:
            aside |= meets(grown) & ~good
            doubtful = True
        else:
            rules.append(Rule(tuple(chosen)))
            left &= ~meets(chosen)


def kept(rules: list[Rule]) -> Column:
    """False where the base checks fail or a rule applies, tested in order; true elsewhere."""
    verdict = F.when(base_failed(), False)
    for rule in rules:
        verdict = verdict.when(rule.condition(), False)
    return verdict.otherwise(True)


def judge_documents(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Statistics and verdict of every document, by rules learned from its labels.

    Returns ``doc_id``, the columns of `STATISTICS`, ``base_failed`` and
    ``kept``, one row per input row. A null text has no words and fails.
    """
    rows = stored(with_statistics(docs.select("doc_id", "text"), "text").drop("text"), "text-statistics")
    rules = learn_rules(stored(rows.join(labels.select("doc_id", label), "doc_id"), "labelled-statistics"), label)
    return rows.select("doc_id", *STATISTICS, base_failed().alias("base_failed"), kept(rules).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED_TEXTS) -> DataFrame:
    """The rows of `docs` that pass, with all their columns.

    Rules are learned from about `most` documents of either label and then
    applied while the documents are read, so texts are not shuffled.
    """
    known, _ = labelled_texts(docs, labels, label, most)
    rules = learn_rules(stored(with_statistics(known, "text").drop("text"), "labelled-statistics"), label)
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col("text").alias("_text"))
    # Row numbers keep the filter behind the statistics; pushed below them, it would repeat their expressions many times.
    judged = with_statistics(row, "_text").withColumn("_number", F.monotonically_increasing_id())
    return judged.where(kept(rules) & (F.col("_number") >= 0)).select("_row.*")
