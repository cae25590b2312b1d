"""Save and load trained models in a target folder."""

from pyspark.ml import PipelineModel

from kerbstone.errors import StorageError
from kerbstone.storage.folder import TempFolder
from kerbstone.storage.target import Target


class ModelStore:
    """Versioned storage for one model. A version becomes visible only after it is fully written."""

    def __init__(self, target: Target, name: str):
        self._folder = target.folder(f"models/{name}")

    def save(self, model: PipelineModel) -> None:
        """Save a model as the next version."""
        model_dir = TempFolder(self._folder.spark, self._folder.path)
        model.save(model_dir.path)
        self._folder.create_text(
            f"{self._folder.count('*.version') + 1}.version", model_dir.name
        )

    def latest(self) -> PipelineModel:
        """Load the latest version."""
        version = self._folder.count("*.version")
        if not version:
            raise StorageError(f"No model has been saved in {self._folder.path}")
        return PipelineModel.load(
            self._folder / self._folder.read_text(f"{version}.version")
        )
