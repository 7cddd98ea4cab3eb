"""``python -m loanrisk CSV_PATH`` runs the full analysis, from CSV exports to the repayment forecast."""

from loanrisk.cli import report

if __name__ == "__main__":
    report()
