"""Entry point for running jobs with ``python -m tripfold`` or ``spark-submit``."""

from tripfold.cli import main

if __name__ == "__main__":
    main()
