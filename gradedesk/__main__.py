"""Entry point for `python -m gradedesk` and for `spark-submit`."""

from gradedesk.cli import main

if __name__ == "__main__":
    main()
