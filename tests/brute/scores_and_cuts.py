"""Expected output rows for the attribute scoring, discretization and table reshaping plans."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations

from tests.brute import learning as ml
from tests.brute.tables import (
    CATEGORICAL,
    NUMERIC,
    NUMERIC_ATTRS,
    category,
    examples_of,
    values_of,
)


def month_of(timestamp):
    return timestamp.date().replace(day=1)


def contingency(examples):
    cells = Counter(
        (*cell, label) for values, label in examples for cell in enumerate(values)
    )
    return [(*cell, n) for cell, n in cells.items()]


def class_counts(t):
    return [
        (*key, n)
        for key, n in Counter((c.office_id, c.outcome) for c in t.labelled).items()
    ]


def class_entropy(t):
    for office, claims in t.by_office.items():
        counts = Counter(claim.outcome for claim in claims)
        yield office, len(claims), len(counts), ml.entropy(counts.values())


def class_distribution(t):
    counts = ml.classes(t.examples)
    total = len(t.examples)
    return [
        (y, n, total, n / total, ml.entropy(counts.values())) for y, n in counts.items()
    ]


def node_purity(t):
    for values, examples in ml.group_by(t.examples, lambda example: example[0]).items():
        node = ml.Node((), examples)
        n_classes = len(node.classes)
        yield *values, node.n_rows, n_classes, n_classes == 1, node.label, node.n_label


def value_class_counts(t):
    return contingency(t.examples)


def branch_entropy(t):
    for branch, cells in ml.group_by(
        contingency(t.examples), lambda cell: cell[:2]
    ).items():
        counts = [cell[3] for cell in cells]
        yield *branch, sum(counts), sum(counts) / len(t.examples), len(
            counts
        ), ml.entropy(counts)


def branch_sizes(t):
    return [row[:3] for row in branch_entropy(t)]


def information_gain(t):
    return [(attr, score.gain) for attr, score in ml.rank_attributes(t.examples)]


def split_info(t):
    return [(attr, score.split_info) for attr, score in ml.rank_attributes(t.examples)]


def gain_ratio(t):
    for office, claims in t.by_office.items():
        yield from (
            (office, attr, s.ratio)
            for attr, s in ml.rank_attributes(examples_of(claims))
        )


def attribute_gain_ratios(t):
    for rank, (attr, s) in enumerate(ml.rank_attributes(t.examples), 1):
        yield attr, CATEGORICAL[attr], s.n_values, s.gain, s.split_info, s.ratio, rank


def stream_gain_ratios(t):
    return [
        (a, len(t.examples), s.n_values, s.gain, s.ratio)
        for a, s in ml.rank_attributes(t.examples)
    ]


def _best_attribute(examples):
    attr, score = ml.rank_attributes(examples)[0]
    entropy = ml.entropy(ml.classes(examples).values())
    return len(examples), entropy, attr if score.n_values > 1 else None, score.ratio


def best_attribute(t):
    return [_best_attribute(t.examples)] if t.examples else []


def best_attribute_per_office(t):
    return [
        (office, *_best_attribute(examples_of(c))) for office, c in t.by_office.items()
    ]


def attribute_pair_gains(t):
    attr_scores = dict(ml.rank_attributes(t.examples))
    for a, b in combinations(sorted(attr_scores), 2):
        joint = ml.score(t.examples, a, b)
        synergy = joint.gain - attr_scores[a].gain - attr_scores[b].gain
        mutual_info = (
            attr_scores[a].split_info + attr_scores[b].split_info - joint.split_info
        )
        yield a, b, joint.n_values, joint.gain, joint.ratio, ml.snap_to_zero(
            synergy
        ), ml.snap_to_zero(mutual_info)


def monthly_attribute_scores(t):
    ranks = {}
    for month, claims in sorted(
        ml.group_by(t.labelled, lambda c: month_of(c.filed_at)).items()
    ):
        previous_month = (month - timedelta(days=1)).replace(day=1)
        for rank, (attr, score) in enumerate(
            ml.rank_attributes(examples_of(claims)), 1
        ):
            ranks[month, attr] = rank
            yield month, attr, len(claims), score.ratio, rank, ranks.get(
                (previous_month, attr)
            )


def merge_monthly_counts(t):
    cells = [
        ((month_of(c.filed_at), *cell, c.outcome), month_of(c.received_at))
        for c in t.labelled
        for cell in enumerate(values_of(c))
    ]
    for cell, entries in ml.group_by(cells, lambda entry: entry[0]).items():
        yield *cell, len(entries), max(received_month for _, received_month in entries)


def stream_window_class_entropy(t):
    entries = [
        (
            (c.filed_at.date() - timedelta(days=day_offset), category(c.product)),
            c.outcome,
        )
        for c in t.labelled
        for day_offset in range(7)
    ]
    for window, window_entries in ml.group_by(entries, lambda entry: entry[0]).items():
        counts = ml.classes(window_entries)
        yield *window, len(window_entries), ml.majority_class(counts), ml.entropy(
            counts.values()
        )


def _cut_row(cut):
    return (
        cut.threshold,
        cut.left.total(),
        cut.right.total(),
        cut.score.gain,
        cut.score.ratio,
    )


def threshold_scores(t):
    for attr in NUMERIC_ATTRS:
        yield from (
            (attr, *_cut_row(cut)) for cut in ml.cuts(ml.column(t.mixed_examples, attr))
        )


def candidate_thresholds(t):
    return [row[:2] for row in threshold_scores(t)]


def _best_cuts(groups):
    for key, claims in groups.items():
        for attr in NUMERIC_ATTRS:
            if cut := ml.best_cut(ml.column(examples_of(claims, numbers=True), attr)):
                yield key, attr, cut


def best_thresholds(t):
    for attr in NUMERIC_ATTRS:
        points = ml.column(t.mixed_examples, attr)
        if cut := ml.best_cut(points):
            split_sizes = cut.left.total(), cut.right.total()
            yield attr, len(
                ml.cuts(points)
            ), cut.threshold, cut.score.ratio, *split_sizes
        else:
            yield attr, 0, None, None, None, None


def best_thresholds_per_office(t):
    for office, attr, cut in _best_cuts(t.by_office):
        yield office, attr, cut.threshold, cut.score.ratio, cut.left.total(), cut.right.total()


def best_thresholds_per_product(t):
    by_product = ml.group_by(t.labelled, lambda claim: claim.product)
    return [
        (product, attr, *_cut_row(cut)) for product, attr, cut in _best_cuts(by_product)
    ]


def multiway_discretize(t):
    for attr in NUMERIC_ATTRS:
        if points := [
            p for p in ml.column(t.mixed_examples, attr) if ml.is_finite(p[0])
        ]:
            yield from (
                (attr, bin_index, *row)
                for bin_index, row in enumerate(ml.intervals(points))
            )


def _bins(claim, thresholds):
    return [
        ml.bin_of(getattr(claim, name), t)
        for name, t in zip(NUMERIC, thresholds, strict=True)
    ]


def binarize_at_given_thresholds(t):
    return [
        (claim.claim_id, *_bins(claim, (2500.0, 30.0, 65.5))) for claim in t.new_claims
    ]


def binarize_at_learned_thresholds(t):
    return [
        (claim.claim_id, *_bins(claim, t.thresholds.values())) for claim in t.new_claims
    ]


def discretize_claims(t):
    return [(c.claim_id, *_bins(c, t.thresholds.values()), c.outcome) for c in t.claims]


def categorical_training_rows(t):
    for c in t.labelled:
        categories = (getattr(c, name) for name in CATEGORICAL)
        yield c.claim_id, *categories, *_bins(c, t.thresholds.values()), c.outcome


def melt_attributes(t):
    for claim in t.claims:
        for attr, name in enumerate(CATEGORICAL + NUMERIC):
            value = getattr(claim, name)
            text = ml.print_double(value) if isinstance(value, float) else str(value)
            yield claim.claim_id, attr, None if value is None else text, claim.outcome


def split_rows_on_cause(t):
    for c in t.labelled:
        other_values = (getattr(c, name) for name in CATEGORICAL if name != "cause")
        yield c.claim_id, *other_values, c.outcome, category(c.cause)


def split_rows_on_best_attribute(t):
    attr = _best_attribute(t.examples)[2] if t.examples else None
    for claim in t.labelled if attr is not None else []:
        values = list(values_of(claim))
        yield claim.claim_id, attr, values.pop(attr), values, claim.outcome


def index_rows(t):
    arrival_order = sorted((claim.received_at, claim.claim_id) for claim in t.claims)
    return [(index, claim_id) for index, (_, claim_id) in enumerate(arrival_order)]


def holdout_split(t):
    for index, claim in enumerate(t.labelled):
        yield index, claim.claim_id, "train" if index < len(t.train) else "test"


def pivot_cells_to_rows(t):
    for row_id, answers, label in t.records:
        yield row_id, [answers.get(attr) for attr in range(48)], len(answers), label


def wide_records(t):
    return [
        (row_id, n, *values, label)
        for row_id, values, n, label in pivot_cells_to_rows(t)
    ]


def sparse_attribute_ranking(t):
    for rank, (attr, s) in enumerate(ml.rank_attributes(t.dense_records), 1):
        n_answered = sum(values[attr] != "?" for values, _ in t.dense_records)
        yield attr, n_answered, s.gain, s.split_info, s.ratio, rank


def forward_attribute_selection(t):
    selected = []
    for step in range(1, 6) if t.dense_records else []:
        scores = {
            a: ml.score(t.dense_records, *selected, a)
            for a in range(48)
            if a not in selected
        }
        _, attr = max((round(score.gain, 9), attr) for attr, score in scores.items())
        selected.append(attr)
        yield step, attr, scores[attr].gain, scores[attr].n_values
