"""Pretrained ONNX transformer model. Requires `onnxruntime` and `tokenizers` on the executors."""

import os
import sys
from dataclasses import astuple, dataclass
from pathlib import PurePosixPath
from types import ModuleType
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame

from starsift.functions.labels import CLASSES
from starsift.models.base import MAX_TOKENS, BatchModel, Predict

_NETWORK_CACHE_KEY = "starsift_kept_network"


@dataclass(frozen=True)
class TransformerModel(BatchModel):
    """A three-class sequence classifier, as `model.onnx` and `tokenizer.json` in one folder.

    A plain path must be visible to every executor, on a shared mount or through `--archives`. From
    any other file system Spark fetches the folder once per executor. Either way the weights do not
    pass through the job. The network's first output is the logits.
    """

    folder: str
    name: str = "transformer"
    version: str = "1"
    max_tokens: int = MAX_TOKENS
    batch_size: int = 1024
    texts_per_run: int = 32

    def with_inference(self, df: DataFrame, text: Column) -> DataFrame:
        if self._is_remote():
            df.sparkSession.sparkContext.addFile(self.folder, recursive=True)
        return super().with_inference(df, text)

    def load(self) -> Predict:
        """Load the model. Each worker caches its most recent model for reuse across tasks."""
        path = PurePosixPath(urlsplit(self.folder).path)
        model_dir = SparkFiles.get(path.name) if self._is_remote() else str(path)
        # This package is unpickled again for each task, so store the cache in a separate module.
        cache = vars(
            sys.modules.setdefault(_NETWORK_CACHE_KEY, ModuleType(_NETWORK_CACHE_KEY))
        )
        key = astuple(self), os.path.getmtime(f"{model_dir}/model.onnx")
        if cache.get("key") != key:
            cache.update(predict=self._open(model_dir), key=key)
        return cache["predict"]

    def _open(self, model_dir: str) -> Predict:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        pad_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)

        task = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task.cpus() if task else 1
        session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)
        input_names = [node.name for node in session.get_inputs()]

        def predict(texts: pa.Array) -> np.ndarray:
            encoded = [
                tokens.ids for tokens in tokenizer.encode_batch(texts.to_pylist())
            ]
            logits = np.empty((len(encoded), len(CLASSES)))
            # Batch texts of similar length together to minimize padding.
            by_length = np.argsort([len(ids) for ids in encoded], kind="stable")
            for start in range(0, len(encoded), self.texts_per_run):
                rows = by_length[start : start + self.texts_per_run]
                inputs = _pad_inputs([encoded[row] for row in rows], pad_id)
                logits[rows] = session.run(
                    None, {name: inputs[name] for name in input_names}
                )[0]
            return logits

        return predict

    def _is_remote(self) -> bool:
        return urlsplit(self.folder).scheme not in ("", "file")


def _pad_inputs(encoded: list[list[int]], pad_id: int) -> dict[str, np.ndarray]:
    lengths = np.array([len(ids) for ids in encoded])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    ids = np.full(mask.shape, pad_id, np.int64)
    ids[mask] = np.concatenate(encoded)
    return {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
