"""Change history of hospitals, their listings and their ratings."""
