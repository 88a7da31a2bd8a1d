"""Run with `python -m rackwatch`, or pass this file to `spark-submit`."""

from rackwatch.cli import main

if __name__ == "__main__":
    main()
