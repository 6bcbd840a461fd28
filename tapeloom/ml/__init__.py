"""Feature preprocessing, models and evaluation. Only model-sized results are collected to the driver."""
