"""keelson: Spark jobs for ship-tracking (AIS) message feeds stored as
MessagePack files: decoding, incremental and streaming extraction of vessel
draught reports, weather enrichment, sorting, indexing, grouping and
lossless re-writing of messages."""
