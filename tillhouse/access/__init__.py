"""Warehouse permissions and auditing. These jobs report on access but do not restrict it."""
