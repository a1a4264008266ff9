"""Spark ML persistence for pipeline stages with state beyond their Params, such as forests."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)

from liftline.sources.workspace import Workspace

# Subdirectory where Spark ML stores a stage's class, UID and Params.
_METADATA = "metadata"


class FolderPersistence(MLWritable, MLReadable, ABC):
    """Mixin adding ``PipelineModel.save`` and ``load`` support to stages with custom data.

    Spark ML metadata is stored alongside the stage's data. Any job can therefore read a saved stage
    as a plain directory, and a directory written by a job loads as a stage with default Params.
    """

    @abstractmethod
    def save_data(self, workspace: Workspace) -> None:
        """Save all state except the Params, overwriting any previously saved data."""

    @classmethod
    @abstractmethod
    def load_data(cls, workspace: Workspace) -> FolderPersistence:
        """Load a stage from the data written by ``save_data``."""

    def write(self) -> DefaultParamsWriter:
        """Return a writer that fails if the path exists, as Spark's built-in writers do."""
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for stages of this class."""
        return _Reader(cls)

    def save(self, path: str | Workspace) -> None:
        """Save the full stage to a new path, or only its data to a job's output ``Workspace``."""
        if isinstance(path, Workspace):
            self.save_data(path)
        else:
            self.write().save(path)

    @classmethod
    def load(cls, path: str | Workspace) -> FolderPersistence:
        """Load a stage saved in either format, or raise an error listing all missing artifacts."""
        if isinstance(path, Workspace):
            return cls.read().session(path.spark).load(path.root)
        return cls.read().load(path)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        workspace = Workspace.open(self.sparkSession, path)
        if workspace.exists():
            raise FileExistsError(f"{path} exists already")
        # Write Params first: missing data fails on load, but missing Params silently use defaults.
        super().saveImpl(path)
        self.instance.save_data(workspace)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> FolderPersistence:
        workspace = Workspace.open(self.sparkSession, path)
        stage = self.cls.load_data(workspace)
        if workspace.has(_METADATA):
            metadata = self.loadMetadata(path, workspace.spark)
            # Different stage classes can share a data layout but interpret Params differently.
            if metadata["class"] == f"{self.cls.__module__}.{self.cls.__name__}":
                self.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage
