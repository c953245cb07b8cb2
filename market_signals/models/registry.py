"""Model registry: saved models and their version table."""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from market_signals.columns import resolve_horizons
from market_signals.functions import constant_rows, with_columns
from market_signals.sources.datasets import Dataset
from market_signals.sources.files import Files

log = logging.getLogger(__name__)

VERSION_SCHEMA = """horizon STRING, number INT, version STRING, is_current BOOLEAN,
    model_type STRING, n_trees INT, accuracy DOUBLE, roc_auc DOUBLE, precision_up DOUBLE,
    recall_up DOUBLE, f1 DOUBLE, confidence_threshold DOUBLE, train_rows BIGINT, test_rows BIGINT,
    train_from DATE, train_to DATE, test_from DATE, test_to DATE, trained_at TIMESTAMP,
    model_folder STRING, shards INT"""
