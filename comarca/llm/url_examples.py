"""Invented URLs (without scheme) that show a classifier ordinary and unwanted sites."""

#: Words in the names of sites that public filter lists block, by the usual categories.
BLOCKED_WORDS = {
    "adult": "adult sex porn xxx erotic nude cams escort fetish milf",
    "gambling": "casino bets betting poker slots roulette jackpot lottery odds bingo",
    "pharmacy": "pills pharmacy viagra cialis meds steroids diet tramadol rx detox",
    "advertising": "ads adserver banner popup sponsor clicks promo affiliate doubleclick impressions",
    "tracking": "track tracker pixel beacon telemetry fingerprint counter retarget metrics collect",
    "spam": "spam seo backlinks bulkmail linkfarm traffic rank mailer autoposter doorway",
    "phishing": "login verify secure-account update-billing signin wallet-recovery unlock confirm password suspended",
    "malware": "crack keygen warez torrent serial hacktool loader trojan botnet exploit",
    "money": "loans payday credit crypto doubler forex invest quick-cash rich profit",
    "prizes": "free win winner prize claim giveaway gift lucky bonus reward",
    "counterfeit": "replica fake cheap discount outlet knockoff copies knock-offs bags watches",
}
#: Words in the names of ordinary sites, by subject.
ALLOWED_WORDS = {
    "learning": "library university school college physics courses students science academy research",
    "news": "news daily post weekly herald gazette times review tribune journal",
    "home": "garden kitchen recipes woodwork knitting furniture paint pottery sewing baking",
    "nature": "birds river forest mountain ocean weather astronomy plants island geology",
    "culture": "museum theatre music cinema poetry history opera gallery literature archive",
    "public": "council parliament police hospital court ministry census city region senate",
    "travel": "railway hotels hiking maps portugal ferry airport camping bicycle tours",
    "trade": "bookshop farm market bakery engineering insurance printing foundry logistics textiles",
    "computing": "docs software code linux data compiler wiki forum network robotics",
    "sport": "football chess rowing tennis marathon swimming club league stadium climbing",
    "people": "family church village union youth seniors volunteers parents neighbours society",
}


def word_hosts(words: dict[str, str]) -> list[str]:
    """Hosts from the words of each category: alone, and joined with the next, third and fourth one."""
    hosts = []
    for group in words.values():
        group = group.split()
        for i, word in enumerate(group):
            names = [word, *[f"{word}-{group[(i + step) % len(group)]}" for step in (1, 3, 4)]]
            hosts += [f"{('', 'www.', 'm.', 'blog.')[(i + k) % 4]}{name}.example.{('com', 'net', 'org')[(i + k) % 3]}" for k, name in enumerate(names)]
    return hosts


ALLOWED = [
    "www.city-library.example.org/en/catalogue", "news.daily-post.example.com/2021/04/elections",
    "blog.gardening.example.net/tomatoes", "docs.open-tools.example.org/guide/install", "en.encyclopedia.example.org/wiki/River",
    "www.university.example.edu/physics/courses", "recipes.kitchen.example.com/soup/lentil", "museum.example.org/es/exposiciones",
    "weather.example.net/de/berlin", "www.local-history.example.org/fr/villages", "forum.cyclists.example.com/en/12",
    "science-today.example.com/articles/plankton", "www.hospital.example.org/departments", "travel.example.net/en/portugal/porto",
    "www.bookshop.example.com/fiction/new", "blog.astronomy.example.org/en/345", "school.example.net/timetable",
    "theatre.example.com/de/spielplan", "www.parliament.example.org/debates/2019", "maps.example.net/en/78",
    "music-lessons.example.com/piano/beginners", "www.farmers-market.example.org/opening", "m.railway.example.net/fr/horaires",
    "nature-photos.example.com/birds/heron", "www.translation.example.org/en/dictionary", "chess-club.example.net/es/torneos",
    "archive.example.org/letters/1890", "www.weekly-review.example.com/books", "health-advice.example.org/en/sleep",
    "blog.woodwork.example.net/joints.html", "www.council.example.org/planning", "open-data.example.net/en/rainfall",
    # Names of people, places and firms, which hold no telling word: one for each letter.
    "www.abelmann.example.com", "brixworth.example.net", "blog.calderon.example.org", "m.dunmore.example.com", "elvico.example.net",
    "www.fargate.example.org", "gruber.example.com", "m.holloway.example.net", "blog.iversen.example.org", "jankovic.example.com",
    "www.kestrel.example.net", "lomax.example.org", "m.mirante.example.com", "blog.nordhaus.example.net", "okafor.example.org",
    "www.pellegrini.example.com", "quimby.example.net", "m.rasmussen.example.org", "soriano.example.com", "www.takeda.example.net",
    "blog.ulrich.example.org", "m.valente.example.com", "whitcombe.example.net", "xenakis.example.org", "www.yilmaz.example.com",
    "zelenka.example.net",
]
BLOCKED = [
    "casino-jackpot.example.net/spin", "hot-singles.example.com/chat",
    "m.win-big-money.example.net/now", "xxx-videos.example.com/free", "www.replica-watches.example.net/sale",
    "online-casino.example.org/en/slots", "viagra-discount.example.com/order", "free-prizes.example.net/claim",
    "adult-cams.example.com/live", "www.fast-payday-loans.example.com/apply", "betting-tips.example.net/sure-win",
    "porn-tube.example.com/en/1", "cheap-meds.example.net/no-prescription", "crypto-doubler.example.com/invest",
    "www.poker-bonus.example.com/free-chips", "lottery-winner.example.net/claim", "miracle-diet-pills.example.com/buy",
    "sexy-girls.example.net/dating", "free-slots.example.com/casino", "bet-now.example.com/en/odds", "download-cracks.example.net/keygen",
    "www.get-rich-quick.example.com/secret", "escort-agency.example.net/book", "free-iphone.example.com/winner",
    "cheap-cialis.example.net/pharmacy", "m.live-bets.example.com/de/1", "instant-loans.example.net/bad-credit",
    "seo-backlinks.example.com/buy-cheap", "discount-pharmacy-pills.example.com/en/2", "roulette-system.example.net/win",
]
#: Paths of front pages and numbered pages, as likely on one kind of site as on the other.
NEUTRAL_PATHS = ["", "/", "/index.html", "/en/12", "/de/345/", "/fr/6789.html"]
