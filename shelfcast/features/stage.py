"""Base class for the library's dataclass pipeline stages, with MLlib persistence support."""

from __future__ import annotations

import io
import json
from dataclasses import asdict, dataclass, fields

import numpy as np
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from shelfcast.concurrency import map_concurrently
from shelfcast.series import Series
from shelfcast.sources.folders import Folder


@dataclass(eq=False)
class Stage(Params, MLReadable, MLWritable):
    """Mixin for an ``Estimator``, ``Transformer`` or ``Model`` whose parameters are dataclass fields.

    Fitted per-series or per-level state is kept in a DataFrame and saved as Parquet, so it can scale to any size.
    """

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        """Return an ``MLWriter`` for this stage; ``save(path)`` is a shortcut for ``write().save(path)``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return an ``MLReader`` for this class; ``load(path)`` is a shortcut for ``read().load(path)``."""
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        serialized = {
            f.name: self._store(getattr(self.stage, f.name), f"{path}/{f.name}")
            for f in fields(self.stage)
        }
        cls = type(self.stage)
        metadata = {
            "class": f"{cls.__module__}.{cls.__name__}",
            "uid": self.stage.uid,
            "fields": serialized,
        }
        (Folder(self.sparkSession, path) / "metadata").write_text(
            "part-00000", json.dumps(metadata)
        )

    def _store(self, value: object, path: str) -> tuple[str, object]:
        if isinstance(value, DataFrame):
            value.write.parquet(path)
            return "table", None
        if isinstance(value, MLWritable):
            value.save(path)
            return "stage", None
        if isinstance(value, Series):
            return "series", asdict(value)
        if isinstance(value, np.ndarray):
            np.save(buffer := io.BytesIO(), value, allow_pickle=False)
            Folder(self.sparkSession, path).write_bytes("values.npy", buffer.getvalue())
            return "array", None
        if isinstance(value, dict):
            return "mapping", {
                name: self._store(item, f"{path}/{name}")
                for name, item in value.items()
            }
        if isinstance(value, (list, tuple)):
            entries = [(item, f"{path}/{index}") for index, item in enumerate(value)]
            if any(isinstance(item, MLWritable) for item in value):
                return "sequence", map_concurrently(
                    self.sparkSession, lambda entry: self._store(*entry), entries
                )
            return "sequence", [self._store(*entry) for entry in entries]
        return "plain", value


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]) -> None:
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        values = {
            name: self._restore(*serialized, f"{path}/{name}")
            for name, serialized in metadata["fields"].items()
        }
        return self.stage_class(**values)

    def _restore(self, type_tag: str, payload: object, path: str) -> object:
        if type_tag == "table":
            return self.sparkSession.read.parquet(path)
        if type_tag == "stage":
            return DefaultParamsReader.loadParamsInstance(path, self.sparkSession)
        if type_tag == "series":
            return Series(**payload)
        if type_tag == "array":
            return np.load(
                io.BytesIO(Folder(self.sparkSession, path).read_bytes("values.npy"))
            )
        if type_tag == "mapping":
            return {
                name: self._restore(*item, f"{path}/{name}")
                for name, item in payload.items()
            }
        if type_tag == "sequence":
            return tuple(
                self._restore(*item, f"{path}/{index}")
                for index, item in enumerate(payload)
            )
        return payload
