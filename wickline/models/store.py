"""Versioned model storage with a single serving version."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from wickline.models.forecaster import Forecaster
from wickline.storage.files import Location
from wickline.storage.table import Commit, CommitLog

LOADED, TRAINED = "loaded", "trained"

_READ_ERRORS = (Py4JJavaError, PySparkException, ValueError, LookupError, TypeError)

log = logging.getLogger(__name__)


class ModelUnavailable(RuntimeError):
    """Raised when no model is saved or the saved model cannot be read."""


class ModelStore:
    """Stores each model version in its own directory and promotes it with an atomic commit.

    The trees and scaler therefore always change together, and an interrupted save leaves the
    previous serving model in place.
    """

    def __init__(self, root: Location):
        self.root = root
        self._log = CommitLog(root)

    def stage(self, model: Forecaster) -> str:
        """Write a model without promoting it and return its version name."""
        model_dir = self.root.fresh("model")
        model.write(model_dir)
        return model_dir.name

    def promote(self, version: str) -> None:
        """Make a staged or previously served version the serving model."""
        self._log.add(Commit(version, replaces=True), len(self._log))

    def save(self, model: Forecaster) -> None:
        self.promote(self.stage(model))

    def serving_folder(self) -> Location:
        commits = self._log.current()
        if not commits:
            raise ModelUnavailable(f"no model is saved in {self.root}; train one first")
        return self.root / commits[-1].folder

    def load(self) -> Forecaster:
        model_dir = self.serving_folder()
        try:
            return Forecaster.read(model_dir)
        except _READ_ERRORS as error:
            raise ModelUnavailable(
                f"the model in {model_dir} cannot be read"
            ) from error

    def load_or_train(
        self, train_fn: Callable[[], Forecaster]
    ) -> tuple[Forecaster, str]:
        """Load the serving model, or train and save a new one if it is unavailable.

        Return the model and its source, either ``LOADED`` or ``TRAINED``.
        """
        try:
            return self.load(), LOADED
        except ModelUnavailable as error:
            log.info("training a new model: %s", error)
        model = train_fn()
        self.save(model)
        return model, TRAINED
