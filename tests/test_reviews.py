"""Reviews and quarantine: laws on stored tables, and small made-up rows."""

import json

from cardwatch.operators import reviews
from tests import rows


def test_score_cutoffs(spark):
    scored = spark.createDataFrame([("A", 0), ("A", 60), ("B", 60), (None, 90), ("A", 90)], "card_number string, fraud_score int")
    listed = spark.createDataFrame([("A",), ("A",), (None,)], "entity_id string")
    got = {r.cutoff: (r.flagged, r.listed_flagged, r.precision, r.recall)
           for r in reviews.score_cutoff_evaluation(scored, listed).collect()}
    assert got == {90: (2, 1, 0.5, 1 / 3), 60: (4, 2, 0.5, 2 / 3), 0: (5, 3, 0.6, 1.0)}
    none = reviews.score_cutoff_evaluation(scored, listed.where("false")).collect()
    assert {r.recall for r in none} == {None}
