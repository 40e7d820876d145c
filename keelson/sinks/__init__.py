"""Sinks: MessagePack files written from DataFrames."""
