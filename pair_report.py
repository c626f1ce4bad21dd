"""Command line of the pair-report job: spark-submit pair_report.py <input folder> <output folder>"""

import sys

from cobasket.plans.job import main

if __name__ == "__main__":
    sys.exit(main())
