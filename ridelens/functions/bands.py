"""Age and salary bands used by marketing segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed five-year age bands: (lower bound inclusive, label); 50 and over is '50+'.
AGE_BANDS = [(20, "20to25"), (25, "25to30"), (30, "30to35"), (35, "35to40"), (40, "40to45"), (45, "45to50")]
AGE_TOP_BAND = (50, "50+")

# Right-closed salary bands in rupees: (upper bound inclusive, label); above 25 lakh is '25lac+'.
SALARY_BANDS = [(500000, "0to5lac"), (1000000, "5to10lac"), (1500000, "10to15lac"),
                (2000000, "15to20lac"), (2500000, "20to25lac")]
SALARY_TOP_BAND = (2500000, "25lac+")

OTHER_BAND = "Other"


def age_band(age: str | Column = "age") -> Column:
    """Five-year band of an age in years; under 20, unknown or NaN is 'Other'."""
    a = F.col(age) if isinstance(age, str) else age
    a = F.nanvl(a.cast("double"), F.lit(None).cast("double"))
    expr = F.when(a >= AGE_TOP_BAND[0], F.lit(AGE_TOP_BAND[1]))
    for lower, label in reversed(AGE_BANDS):
        expr = expr.when(a >= lower, F.lit(label))
    return expr.otherwise(F.lit(OTHER_BAND))


def salary_band(salary: str | Column = "salary") -> Column:
    """Band of the salary truncated to whole rupees; non-positive or unknown is 'Other'."""
    s = F.col(salary) if isinstance(salary, str) else salary
    s = F.floor(F.nanvl(s.cast("double"), F.lit(None).cast("double")))
    expr = F.when(s <= 0, F.lit(OTHER_BAND))
    for upper, label in SALARY_BANDS:
        expr = expr.when(s <= upper, F.lit(label))
    expr = expr.when(s > SALARY_TOP_BAND[0], F.lit(SALARY_TOP_BAND[1]))
    return expr.otherwise(F.lit(OTHER_BAND))
