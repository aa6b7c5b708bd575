"""Test that the feature dictionary covers the churn model inputs."""

from __future__ import annotations

import re
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tests.support import roc_auc
from tillmark.models.dictionary import FEATURE_DEFINITIONS
from tillmark.models.inputs import INPUT_NAMES
from tillmark.plans import explanations
from tillmark.plans.drift import saved_model_drift


def test_feature_definitions_match_model_inputs():
    assert tuple(FEATURE_DEFINITIONS) == INPUT_NAMES


@pytest.fixture(scope="module")
def attributions(spark, odd_data):
    return explanations.explainability_job(spark, odd_data).toPandas()
