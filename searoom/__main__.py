"""Entry point for `python -m searoom` and for spark-submit."""

from searoom.cli import main

if __name__ == "__main__":
    main()
