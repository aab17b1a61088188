"""Linear detectors: per-class scores as native expressions, arg-max to a label.

A detector is a small table of ``(label_id, feature, weight)`` rows plus
the class names of its family.  Both are model parameters of bounded
size, loaded once and inlined into the plan, so scoring is a projection
inside whole-stage codegen: no join, no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.operators.lookups import collect_bounded

BIAS = "bias"
CLEAN = "clean"


@dataclass
class LinearDetector:
    """Class ``k`` scores ``sum_f weights[k][f] * value(f)``; the best class wins.

    Ties go to the lowest id.  ``bias`` has value 1 and a feature missing
    from the row's feature map has value 0.
    """

    family: str
    labels: dict[int, str]
    weights: dict[int, dict[str, float]] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, weights: DataFrame, labels: DataFrame, family: str) -> "LinearDetector":
        """Load the detector of ``family`` from the weight and label tables."""
        label_rows = collect_bounded(
            labels.filter(F.col("family") == family).select("label_id", "label").distinct())
        if not label_rows:
            raise ValueError(f"no class labels for family {family!r}")
        names = {int(r["label_id"]): r["label"] for r in label_rows}
        weight_rows = collect_bounded(
            weights.filter(F.col("family") == family)
                   .select("label_id", "feature", "weight").distinct())
        table: dict[int, dict[str, float]] = {}
        for r in weight_rows:
            table.setdefault(int(r["label_id"]), {})[r["feature"]] = float(r["weight"])
        return cls(family=family, labels=names, weights=table)

    def referenced_features(self) -> set[str]:
        """Feature names that carry a weight."""
        return {f for per_class in self.weights.values() for f in per_class if f != BIAS}

    def scores(self, features: dict[str, Column]) -> dict[int, Column]:
        """One score expression per class id."""
        out = {}
        for label_id in sorted(self.labels):
            total = F.lit(0.0)
            for name, weight in sorted(self.weights.get(label_id, {}).items()):
                value = F.lit(1.0) if name == BIAS else features.get(name)
                if value is None:
                    continue
                total = total + F.lit(weight) * F.coalesce(value.cast("double"), F.lit(0.0))
            out[label_id] = total
        return out

    def predict(self, features: dict[str, Column]) -> tuple[Column, Column]:
        """``(label_id, label)`` expressions for one row's features."""
        scored = [F.struct(score.alias("s"), F.lit(-label_id).alias("neg_id"))
                  for label_id, score in self.scores(features).items()]
        best = F.greatest(*scored) if len(scored) > 1 else scored[0]
        label_id = (-best["neg_id"]).cast("long")
        names = F.create_map(*[x for i, name in sorted(self.labels.items())
                               for x in (F.lit(i).cast("long"), F.lit(name))])
        return label_id, F.element_at(names, label_id)

    def margin(self, features: dict[str, Column]) -> Column:
        """The best score less the second best; 0 on a tie.  Needs two classes."""
        ranked = F.sort_array(F.array(*self.scores(features).values()), asc=False)
        return F.get(ranked, 0) - F.get(ranked, 1)

    def transform(self, df: DataFrame, features: dict[str, Column]) -> DataFrame:
        """Append ``label_id`` and ``label`` to ``df``."""
        label_id, label = self.predict(features)
        return df.withColumn("label_id", label_id).withColumn("label", label)


UNKNOWN = "unknown"


def decode_labels(df: DataFrame, model_labels: DataFrame, family: str | Column = "log_type",
                  label_id: str = "label_id", out: str = "label",
                  broadcast_limit: int = 100_000) -> DataFrame:
    """Name class ids through the ``(family, label_id, label)`` table.

    An id that the table does not know becomes ``unknown`` (and so counts
    as an attack downstream).  The label table is broadcast only after its
    row count is checked against ``broadcast_limit``; a larger table joins
    by shuffle instead.
    """
    fam = F.col(family) if isinstance(family, str) else family
    names = (model_labels.select(F.col("family").alias("_fam"), F.col("label_id").alias("_lid"),
                                 F.col("label").alias("_name"))
                         .dropDuplicates(["_fam", "_lid"]))
    small = names.limit(broadcast_limit + 1).count() <= broadcast_limit
    side = F.broadcast(names) if small else names
    keyed = df.withColumn("_fam_key", fam).withColumn("_lid_key", F.col(label_id).cast("long"))
    joined = keyed.join(side, (F.col("_fam_key") == F.col("_fam"))
                        & (F.col("_lid_key") == F.col("_lid")), "left")
    return (joined.withColumn(out, F.coalesce(F.col("_name"), F.lit(UNKNOWN)))
                  .drop("_fam_key", "_lid_key", "_fam", "_lid", "_name"))

