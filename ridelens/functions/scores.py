"""Net Promoter Score as Spark aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# NPS thresholds on the 0-10 "would you recommend us" scale.
PROMOTER_MIN = 9
DETRACTOR_MAX = 6


def nps_columns(score: str | Column = "score") -> list[Column]:
    """Aggregates ``responses`` and ``nps`` over the rows of a group.

    Every row is a response. Null and NaN scores are neither promoters nor
    detractors but stay in the denominator; out-of-range scores compare as
    numbers. An empty group gives a null score.
    """
    s = F.col(score) if isinstance(score, str) else score
    s = F.nanvl(s.cast("double"), F.lit(None).cast("double"))
    responses = F.count(F.lit(1))
    net = F.count_if(s >= PROMOTER_MIN) - F.count_if(s <= DETRACTOR_MAX)
    return [
        responses.alias("responses"),
        F.try_divide(F.lit(100.0) * net, responses.cast("double")).alias("nps"),
    ]
