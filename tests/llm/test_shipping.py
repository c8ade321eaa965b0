"""Tests that pickled task code can be deserialized on an executor without daybook installed."""

import subprocess
import sys

from pyspark import cloudpickle

from daybook.llm.fingerprints import OrderMinHash
from daybook.llm.lexicon import Lexicon
from daybook.llm.quality import vote
from daybook.llm.set_relations import SkippingIndex
from daybook.llm.shingles import ShingleConfig
from daybook.llm.tokenizing import Encoder


def test_task_code_unpickles_without_library_installed(tmp_path):
    payload = cloudpickle.dumps(
        [Encoder, Lexicon, OrderMinHash(), ShingleConfig(), SkippingIndex, vote]
    )
    script = "import pickle, sys; sys.modules['daybook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
