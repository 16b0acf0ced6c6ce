"""The pooled demand model fitted by MLlib's iterative solver.

The closed-form fit solves a features x features system on the driver, which stops being
sensible past a few thousand levels. MLlib's L-BFGS solver instead makes repeated
distributed passes over sparse feature vectors, so it scales with the number of levels.
On a singular design it reaches a least-squares solution that need not be minimum-norm,
so only the identified quantities (the price slope and R^2) are reported.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdle.operators.model import FACTORS, NUMERIC, ModelInputError, feature_frame


def fit_iterative(fact: DataFrame, max_iter: int = 500, tol: float = 1e-12) -> dict:
    """{'price_slope', 'r2', 'iterations'} from L-BFGS least squares with an intercept.

    Null and unseen levels are indexed into an extra bucket that the encoder drops, so they
    set no indicator, exactly like the closed-form fit.
    """
    x = feature_frame(fact)
    if not x.where(F.col("y").isNull()).isEmpty():
        raise ModelInputError("fact rows have a null target; the target must be complete")
    stages = []
    vecs = []
    for col, _ in FACTORS:
        stages.append(
            StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        )
        stages.append(OneHotEncoder(inputCol=f"{col}_idx", outputCol=f"{col}_vec", dropLast=True))
        vecs.append(f"{col}_vec")
    stages.append(VectorAssembler(inputCols=[f"x_{c}" for c in NUMERIC] + vecs, outputCol="features"))
    stages.append(
        LinearRegression(
            featuresCol="features", labelCol="y", solver="l-bfgs", regParam=0.0, elasticNetParam=0.0,
            maxIter=max_iter, tol=tol, standardization=True, fitIntercept=True,
        )
    )
    model = Pipeline(stages=stages).fit(x)
    lr = model.stages[-1]
    summary = lr.summary
    return {
        "price_slope": float(lr.coefficients[0]),
        "r2": float(summary.r2),
        "iterations": int(summary.totalIterations),
    }
