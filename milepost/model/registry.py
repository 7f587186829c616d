"""File-based registry of severity models: tracking the active model and promoting a better one."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning import FillValues, clean
from milepost.model.features import build_split_features
from milepost.sources import files
from milepost.sources.attempts import Attempts
from milepost.sources.tables import create_small_table
