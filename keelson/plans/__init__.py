"""The jobs: each is a function of a Spark session and a feed folder."""
