"""Entry point for `python -m keyscout` and spark-submit."""

from keyscout.cli import main

if __name__ == "__main__":
    main()
