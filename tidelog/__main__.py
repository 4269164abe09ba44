"""Run a job: python -m tidelog JOB --input-dir DIR [options]."""

from tidelog.cli import main

if __name__ == "__main__":
    main()
