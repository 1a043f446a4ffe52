import os
import subprocess
import sys

from pyspark import cloudpickle

from fundlabel.llm import (
    anchors,
    block_search,
    decontamination,
    language,
    pieces,
    quality,
    suffix_tree,
    toxicity,
)
from fundlabel.llm.pii import detector, patterns


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_code = [
        anchors.BlockCode,
        block_search.Shard,
        decontamination.WindowSet,
        detector.Tagger,
        language.LanguageModel,
        patterns.find_patterns,
        pieces.Encoder,
        quality.QualityModel,
        suffix_tree.phrases,
        toxicity.ToxicityModel,
    ]
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        command,
        input=cloudpickle.dumps(executor_code),
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=60,
    )
