"""Relational tables with schema enforcement, backed by files or a JDBC database."""

from pyspark.sql import SparkSession
from emberlog.relational.jdbc import JdbcTable
from emberlog.relational.table import Table
