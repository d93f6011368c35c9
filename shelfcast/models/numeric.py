"""Base class for fitted regressors that run batch prediction on NumPy arrays."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.features.stage import Stage
from shelfcast.session import register_pickle_by_value


@dataclass(eq=False)
class NumericModel(Stage, Model):
    """A model that predicts from either MLlib feature vectors or a struct of numeric features."""

    features_col: str
    prediction_col: str

    @abstractmethod
    def kernel(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return the function that each task applies to a feature matrix to get one prediction per row."""

    def prediction(self, feature_struct: Column) -> Column:
        """Return the prediction column for a struct of features, which is much cheaper than using a vector."""
        register_pickle_by_value()
        kernel = self.kernel()

        @arrow_udf("double")
        def predict(structs: pa.Array) -> pa.Array:
            return pa.array(
                kernel(np.array([field.to_numpy() for field in structs.flatten()]).T)
            )

        return predict(feature_struct)

    def _transform(self, rows: DataFrame) -> DataFrame:
        register_pickle_by_value()
        kernel = self.kernel()

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(
                kernel(vectors.flatten().to_numpy().reshape(len(vectors), -1))
            )

        return rows.withColumn(
            self.prediction_col, predict(vector_to_array(self.features_col))
        )
