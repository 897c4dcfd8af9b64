"""Labels, shares and their display forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import ERROR_LABEL
from .expressions import let

# Display names of the three labels in the reports (French, as the dashboard shows them).
FRENCH_LABELS = {"positive": "Positif", "negative": "Négatif", "neutral": "Neutre"}
NEGATIVE_ALERT_TYPE = "Négatif"
POSITIVE_ALERT_TYPE = "Positif"

POSITIVE_CUTOFF = 0.05
NEGATIVE_CUTOFF = -0.05


def label_from_compound(
    compound: Column, positive: float = POSITIVE_CUTOFF, negative: float = NEGATIVE_CUTOFF
) -> Column:
    """positive at or above ``positive``, negative at or below ``negative``, else
    neutral; a null score is the ``error`` label."""
    return let(
        compound,
        lambda c: F.when(c.isNull(), F.lit(ERROR_LABEL))
        .when(c >= positive, F.lit("positive"))
        .when(c <= negative, F.lit("negative"))
        .otherwise(F.lit("neutral")),
    )


def french_label(label: Column) -> Column:
    """French display name of a label; any other value gives null."""
    pairs = []
    for key, value in FRENCH_LABELS.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), label)


def share(count: Column, total: Column) -> Column:
    """``100 * count / total`` as an unrounded double; null for a zero total."""
    return F.try_divide(count.cast("double") * 100.0, total.cast("double"))


def share_rounded(count: Column, total: Column) -> Column:
    """Share to one decimal, ties to even; 0 for a zero total."""
    return F.coalesce(F.bround(share(count, total), 1), F.lit(0.0))


def reaches(count: Column, total: Column, threshold_pct: int) -> Column:
    """``count / total >= threshold_pct %`` compared exactly in integers."""
    return (count.cast("long") * 100) >= (total.cast("long") * int(threshold_pct))


def percent_text(pct: Column) -> Column:
    """A share as text to one decimal (ties to even) with ``%``, e.g. ``62.5%``."""
    return F.concat(F.bround(pct, 1).cast("string"), F.lit("%"))
