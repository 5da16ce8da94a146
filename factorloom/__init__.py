"""Monthly equity signals on Spark: compute returns and factors from price bars and produce a ranked BUY list."""

from factorloom.models.settings import ModelSettings
from factorloom.operators.features import engineer_features
from factorloom.operators.returns import compute_monthly_delta
from factorloom.plans.monthly import RunReport, StageFailed, Warehouse, run_month
from factorloom.session import build_session

__all__ = [
    "ModelSettings",
    "RunReport",
    "StageFailed",
    "Warehouse",
    "build_session",
    "engineer_features",
    "run_month",
]
