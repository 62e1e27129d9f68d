"""Label selection over a model's parallel label and score arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A label needs a score strictly above this to be chosen.
LABEL_THRESHOLD = 0.7
# Party given to a post that no label scores confidently.
NO_LABEL = "N/A"


def select_label(labels: Column, scores: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """The first label, in array order, whose score is strictly above ``threshold``.

    Null or empty arrays, and arrays with no such score, give 'N/A'.
    """
    hits = F.filter(labels, lambda l, i: F.try_element_at(scores, i + 1) > F.lit(threshold))
    return F.coalesce(F.try_element_at(hits, F.lit(1)), F.lit(NO_LABEL))
