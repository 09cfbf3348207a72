import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from offerloom.operators.worlds import compute_record_probabilities
from offerloom.queries.merges import merge_normalized_names
from tests.support import assert_same_rows, offers, fetch_sql_rows, table

OFFERS = [
    (1, "Lamp", "10.00"),
    (1, "Desk lamp", "9.50"),
    (1, "Lamp", "12.00"),
    (2, "Mug", "4.00"),
    (3, "Pen", None),
    (4, None, "1.00"),
    (4, None, "2.00"),
    (5, None, None),
    (1000, "Cup", None),
    (1000, "cup", None),
]
EXPECTED_MERGED_ROWS = [
    (1, "Desk lamp", "10.00", "pn1=1&pp1=1"),
    (1, "Desk lamp", "12.00", "pn1=1&pp1=2"),
    (1, "Desk lamp", "9.50", "pn1=1&pp1=3"),
    (1, "Lamp", "10.00", "pn1=2&pp1=1"),
    (1, "Lamp", "12.00", "pn1=2&pp1=2"),
    (1, "Lamp", "9.50", "pn1=2&pp1=3"),
    (2, "Mug", "4.00", "1"),
    (3, "Pen", None, "1"),
    (4, None, "1.00", "pp2=1"),
    (4, None, "2.00", "pp2=2"),
    (1000, "Cup", None, "pn2=1"),
    (1000, "cup", None, "pn2=2"),
]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_merge_normalized_names_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    spelling_counts = defaultdict(Counter)
    for cluster_id, name in fetch_sql_rows(
        data_dir, "SELECT cluster_id, p_name FROM offers"
    ):
        if normalized := " ".join(
            unicodedata.normalize("NFKC", name or "").lower().split()
        ):
            spelling_counts[cluster_id, normalized][name] += 1
    n_names = Counter(cluster_id for cluster_id, _ in spelling_counts)
    expected = [
        (
            *key,
            max(sorted(counts), key=counts.get),
            len(counts),
            counts.total(),
            1 / n_names[key[0]],
        )
        for key, counts in spelling_counts.items()
    ]
    assert_same_rows(merge_normalized_names(spark, data_dir).collect(), expected)
