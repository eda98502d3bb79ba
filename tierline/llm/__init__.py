"""Operators that turn raw documents into a training corpus for language models."""

import sys

from pyspark import cloudpickle

from tierline.llm.decontamination import (
    Tiling,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tierline.llm.embeddings import Hyperplanes, near_duplicate_vectors
from tierline.llm.licence_templates import Template
from tierline.llm.licences import scan_licences
from tierline.llm.lines import dedup_lines
from tierline.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from tierline.llm.mixing import Mixture, cycling_weights, mix_sources, plan_mix
from tierline.llm.pii import find_personal_data, mask_personal_data
from tierline.llm.skip_chain import SkipChainTagger
from tierline.llm.token_files import OrcLayout, read_token_files, write_token_files
from tierline.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    restore_texts,
    score_toxicity,
)
from tierline.llm.urls import judge_urls

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Hyperplanes",
    "MinHash",
    "Mixture",
    "OrcLayout",
    "SkipChainTagger",
    "Template",
    "Tiling",
    "contamination_report",
    "cycling_weights",
    "dedup_lines",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "find_leaks",
    "find_personal_data",
    "fit_toxicity",
    "judge_urls",
    "mask_personal_data",
    "mix_sources",
    "near_duplicate_groups",
    "near_duplicate_vectors",
    "plan_mix",
    "read_token_files",
    "restore_texts",
    "scan_licences",
    "score_toxicity",
    "write_token_files",
]
