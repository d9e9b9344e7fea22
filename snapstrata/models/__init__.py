"""Machine learning jobs. They take the same arguments as those in ``snapstrata.jobs``."""
