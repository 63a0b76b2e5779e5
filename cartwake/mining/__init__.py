"""Pattern mining on baskets, journeys and accounts: item associations and related accounts."""
