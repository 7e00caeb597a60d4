"""Reports and slice, dice, roll-up and pivot operations over a star schema."""
