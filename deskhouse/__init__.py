"""An incident-analytics lakehouse for IT service desks, built on PySpark."""

__version__ = "0.1.0"
