"""Production, downtime and OEE analytics for factory data, on Apache Spark."""

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.plant import Plant
from taktline.session import build_session

__all__ = ["DEFAULT_CONFIG", "Plant", "PlantConfig", "build_session"]
