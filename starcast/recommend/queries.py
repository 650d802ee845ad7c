"""Recommendation queries over a directory of typed tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.features.sides import SideTables
from starcast.models.boosting import prepare_training_data
from starcast.models.settings import QUICK, BlendSettings
from starcast.recommend.catalogue import get_business_cities
from starcast.recommend.search import recommend
from starcast.sources.tables import open_dataset
