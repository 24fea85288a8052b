"""CLI entry point. Run with ``python -m bucketlens`` or pass this file to ``spark-submit``."""

from bucketlens.cli import main

if __name__ == "__main__":
    main()
