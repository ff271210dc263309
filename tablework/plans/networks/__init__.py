"""Graph jobs that traverse merchant referrals and shared member contacts to arbitrary depth."""
