"""Entry point for ``python -m clipwise`` and spark-submit."""

from clipwise.cli import main

if __name__ == "__main__":
    main()
