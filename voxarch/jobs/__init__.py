"""Jobs that write directories and tables. Run those that define ``main`` with ``python -m voxarch.jobs.<name>``."""
