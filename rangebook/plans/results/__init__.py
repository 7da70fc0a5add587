"""The gradebook, the leaderboard, and the reports derived from them."""
