"""Batch reports and analyses over purchases and the geolocation tables."""
