"""Spark MLlib models for forecasting KPI incident volume and SLA breaches."""
