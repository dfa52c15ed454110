"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql.functions import col

from paysieve.functions.categories import lookup_with_default
from paysieve.llm.lattice import SubwordLattice
from paysieve.llm.mixing import MixConfig
from paysieve.llm.simhash import SimHash
from paysieve.llm.tokens import Tokenizer

QUALITY_THRESHOLD = 0.7

# Keep a text if at least half of its letters are confidently assigned to one language.
MIN_LANGUAGE_SCORE = 0.5

NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=2)
BOILERPLATE_MIN_SITES = 8

NUM_NEIGHBOURS = 10
TARGET_RECALL = 0.97

SEQUENCE_TOKENS = 2_048
BATCH_TOKENS = 65_536
LENGTH_BUCKETS = 16

# Sources that are not listed here default to the "web" domain.
SOURCES_BY_DOMAIN = {
    "reference": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
    "forums": ["src10", "src11", "src12", "src13", "src14"],
}

MIX_CONFIG = MixConfig(
    weights={
        "domain": {"web": 0.40, "reference": 0.25, "news": 0.20, "forums": 0.15},
        "lang": {"en": 0.50, "de": 0.18, "fr": 0.17, "es": 0.15},
        "source": {},
    },
    share=0.8,
    max_epochs=1.5,
    default_weight=0.05,
)

_RANK_FILE = "byte_bpe_50k.tiktoken"
_PIECE_FILE = "piece_bpe_32k.model"


def get_source_domain(source_column: str) -> Column:
    """Look up each source's domain in `SOURCES_BY_DOMAIN`, defaulting to 'web'."""
    domains = {
        source: name
        for name, sources in SOURCES_BY_DOMAIN.items()
        for source in sources
    }
    return lookup_with_default(col(source_column), domains, "web")


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer used to measure token budgets and batch sizes."""
    return Tokenizer.load(_get_vocabulary_path(tokenizer_dir, _RANK_FILE))


def lattice(tokenizer_dir: str | None = None) -> SubwordLattice:
    """Load the scored subword vocabulary used to compute likelihoods."""
    return SubwordLattice.load(_get_vocabulary_path(tokenizer_dir, _PIECE_FILE))


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
