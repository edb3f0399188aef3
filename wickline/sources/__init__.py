"""Readers, decoders and writers for candle and forecast data formats."""
