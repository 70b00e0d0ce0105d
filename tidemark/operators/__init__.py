"""DataFrame transforms; none of them triggers an action."""
