"""Engagement scores and tiers for the members of a loyalty programme, on PySpark."""

from tierline.operators.scoring import score_members
from tierline.operators.weights import Weights
from tierline.plans.backtest import backtest_tiers
from tierline.plans.erasure import erase_cards
from tierline.plans.publication import (
    Destinations,
    PublicationError,
    Run,
    RunReport,
    Sources,
    run_segmentation,
)
from tierline.plans.segmentation import Segmentation, segment
from tierline.schemas import SchemaError
from tierline.session import build_session
from tierline.sources.data_folder import DataFolder
from tierline.sources.tables import CatalogTable, DatabaseTable, ParquetTable
from tierline.subjects import GAME, PROFILE, REVIEW, SUBJECTS, VOUCHER, Subject

__all__ = [
    "GAME",
    "PROFILE",
    "REVIEW",
    "SUBJECTS",
    "VOUCHER",
    "CatalogTable",
    "DataFolder",
    "DatabaseTable",
    "Destinations",
    "ParquetTable",
    "PublicationError",
    "Run",
    "RunReport",
    "SchemaError",
    "Segmentation",
    "Sources",
    "Subject",
    "Weights",
    "backtest_tiers",
    "build_session",
    "erase_cards",
    "run_segmentation",
    "score_members",
    "segment",
]
