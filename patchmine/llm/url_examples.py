"""A small hand-labelled seed dataset for training the URL model until you have reviewed examples of your own.

All hosts are fictional and use domains reserved for documentation and testing.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Categories excluded from corpora, one per block: adult sites, gambling, drug spam, advertising, spam and fraud, piracy.
BLOCKED_URLS = """
    free-porn-videos.example/latest  www.pornclips.example.com/watch/88213  xxx-tube.test/category/amateur
    m.hot-xxx.example.net/  sexcams-live.example/models/online  www.sexy-girls.example.org/gallery/nude/12
    escort-girls.test/en/london  vip-escorts.example.com/de/berlin  adult-videos.example.net/top/porn
    www.adult-dating.example/hookup/signup  nude-celebs.test/pics/4410.html  erotic-sex-stories.example.org/read/77
    files.hostbox.example/u/42/porn/xxx-clip.html  porno-gratis.example.com/es/videos  live-sex.test/erotic/cams
    hd-porn.example.org/v/5  pornplanet.test/  www.xxxland.example/en/31  xxx.nightowl.example.com/  sex-chat.example/
    escorts.metropole.example.net/7  www.eroticdreams.example/  nude-art-xxx.example.org/9  hookup-sex.test/near-me

    www.royal-casino.example/bonus/free-spins  casino-online.example.org/fr/jeux  luckycasino777.test/slots/play
    poker-rooms.example.net/en/deposit-bonus  www.pokerkings.example.com/tables/5  texas.poker.test/
    mega-slots.example/jackpot  jackpot-slots.example.org/win/3021  www.sports-betting.example.net/odds/today
    live-betting.test/en/bets/991  best-bets.example.com/bonus  roulette-bonus.example/de/casino
    blog.freepages.example.org/online-casino-no-deposit  gambling-tips.test/roulette  www.gamble-now.example.net/poker
    casino.goldstar.example/  www.neoncasino.example.com/es/4  grand-casino.test/  pokerface.example.org/en/18
    slots.fortuna.example.net/  www.vegas-slots.test/62  betting-odds.example/  roulette-poker.example.com/page/3

    cheap-viagra.example/order  buy-viagra-online.example.com/no-prescription  www.generic-cialis.test/buy-now
    cialis-pills.example.net/cheap/20mg  diet-pills.example.org/lose-weight-fast  rx-pills.test/en/order/1187
    www.buy-steroids.example/shop  legal-steroids.example.com/cheap  forum.oldboard.test/profile/buy-cheap-viagra
    viagra.medsdirect.example.org/  www.viagra-cialis.example.net/en/2  sleeping-pills.example/  cialis24.example.com/
    pills-no-prescription.test/14  anabolic-steroids.example.org/  www.blue-pills.example.com/de/8

    ads.mediaflow.example/serve/728x90  ads.pushnet.example.org/click/55102  popup-ads.test/redirect
    adserver.brightnet.example.com/banner/300x250  www.adserver.example.net/impression  adclick.test/r/9f3a
    track.clickpath.example/pixel.gif  click-tracker.example.org/redirect/7714  tracker.statsping.test/pixel
    banner-ads.example.com/en/8841  tracking.affilinet.example.net/click  popunder-traffic.example/go/2290
    ads.quickreach.test/  cdn.ads.example.net/b/17  www.video-ads.example/redirect  adserver7.example.org/4
    pixel.track.example.com/i  track.mailblast.test/redirect/88  adclick-redirect.example.net/  popunder.test/5

    spam-mailer.example/bulk/offer  www.seo-spam.test/page/3318  buy-backlinks.example.org/cheap-seo-links
    free-backlinks.example.net/linkfarm/204  link-farm.example.com/links/page/97  payday-loans.test/instant-cash
    www.fast-payday.example/no-credit-check  get-rich-fast.example.org/easy-cash  win-free-prize.test/claim-now
    claim-your-prize.example.com/winner/661  free-giveaway.example.net/win-phone  verify-account-login.test/secure
    secure-login-verify.example/bank/update  phishing-kit.example.org/  malware-drop.test/payload.exe
    spam.bulkpost.example.net/3  comment-spam.example.com/  www.seo-backlinks.example/  linkfarm.test/en/51
    payday-cash.example.org/  instant-cash-giveaway.example/12  www.phishing-pages.test/verify  malware-kit.example.net/

    warez-zone.example/crack/office  www.fullwarez.example.net/keygen/5120  keygen-serials.test/crack-download
    cracked-games.example.org/free  movie-torrents.example.com/1080p/7321  www.torrent-bay.test/browse/207
    pirate-streams.example/watch-free  mirror.filedump.example.net/warez/crack.zip  free-cracks.test/en/torrent
    warez.darkbox.test/  www.warezbay.example.org/6  keygen-world.example.com/  crack-keygen.example/de/40
    torrents.seedhive.example.net/  www.torrentdock.example/19  pirate-torrent.example.org/  serials-crack.test/2
""".split()

# Benign sites. The last block holds hard negatives that share substrings with blocked URLs.
ALLOWED_URLS = """
    www.morning-herald.example/news/2020/05/council-budget  citygazette.example.com/sport/88120  daily-times.test/
    m.world-news.example.net/en/politics/4471  radio-north.example.org/programmes/live  weather.test/forecast/today
    www.tageszeitung.example/de/wirtschaft/1207  actualites.example.com/fr/culture  noticias-hoy.test/es/ciencia/93
    www.state-university.example.org/admissions  physics.college.test/papers/2019/lattice.pdf  library.example/catalog
    city-museum.example.net/gallery/bronze-age  www.open-textbooks.example.com/free/algebra/3  schule.test/de/klasse-5
    history-archive.example.org/letters/1914/22.html  ecole-du-parc.example/fr/inscription  research-lab.test/people
    wiki.example.net/en/Solar_wind  docs.webkitchen.example/manual/install  forum.gardeners.example.org/topic/5531
    blog.anna-codes.test/2021/11/parsers  www.developer-notes.example.com/tutorial/7  mirror.distro.example.net/pub/iso
    files.town-hall.example/minutes/2022-03.pdf  support.printco.test/account/login  help.mailbox.example.org/faq/12
    www.family-clinic.example/opening-hours  health-advice.example.com/diet/vegetables  pharmacy-school.test/courses
    best-recipes.example.net/soups/lentil  www.kitchen-stories.example.org/read/310  reisen.example/de/berlin/hotels
    travel-guide.test/en/london  voyage-malin.example.com/fr/alpes  cheap-flights.example.net/search  www.hiking.test/
    music-reviews.example/albums/latest  theatre-royal.example.org/tickets/order  www.book-club.example.com/top/2020
    photo-walks.test/pics/7712.html  movie-critic.example.net/reviews/904  board-games.example/rules/chess
    science-videos.example.org/watch/20431  www.girls-football.test/league/tables  sports-club.example.com/de/verein
    shop.bike-parts.example/buy/chain-oil  www.farmers-market.example.net/  savings-bank.test/en/loans/mortgage
    energy-agency.example.org/reports/2018  transport.example.com/timetable/line/14  www.government.test/es/tramites
    jobs.example/offer/6620  online-dictionary.example.net/word/click  www.example.org/about  portal.example.com/en/1
    node7.example.net/page/35  www.miller-and-sons.test/contact  literary-prize.example/winners  status.cloud.test/
    blog.example.org/en/18204  www.valley.example.net/de/5  studio-k.example.com/fr/7730  casa-verde.test/es/2291
    home.example/  www.bluefin.example.org/page/96  makers.example.net/projects/118  kids-corner.test/play/puzzles
    astronomy.example/  www.birdwatch.test/en/44  pottery-guild.example.org/  harbour.example.com/7  chemistry.test/3
    www.orchestra.example.net/  linguistics.example/notes  beekeepers.test/de/21  www.railway-heritage.example.org/
    architects.example.com/  geology.uni.example.net/5  www.bakery.example/  volunteers.test/es/9  cycling.example.org/
    www.poetry.example.com/page/2  statistics.example.net/  marathon.test/2019  www.aquarium.example/fr/16  maps.test/
    economics.example.org/en/8  carpentry.example.com/  www.choir.example.net/1  robotics.example/  nursing.test/30
    sailing.example.org/  www.fossils.example/4  ceramics.example.net/en/6  opera-house.test/  www.botany.example.com/8
    philosophy.example/12  www.knitting.example.org/  translators.test/de/3  parish-hall.example.net/  www.zoo.test/55
    mathematics.example.com/  www.cheese.example/fr/2  observatory.example.org/10  plumbing.test/  fire-brigade.example/
    www.typography.example.net/  veterinary.example.com/6  kayak.test/en/27  www.orchard.example.org/  chess.example/14
    journal.example.net/81  www.insurance.example.com/  youth-hostel.test/es/5  comics.example.org/  www.bridges.test/3
    genealogy.example/  www.wildlife.example.net/9  language-exchange.example.com/  textiles.test/  jazz.example.org/17
    www.mountain-rescue.example/  compilers.example.net/4  www.rugby.example.com/en/73  opticians.test/  tea.example/
    parliament.example.org/60  www.ferries.test/  woodland-trust.example.net/  cinema.example.com/  www.law.example/31

    downloads.editor.example/stable  www.country-roads.test/maps  threads.sewing.example.org/cotton  leads.example.net/
    uploads.school.example.com/essay.pdf  glass-beads.example/shop  soundtrack-fans.test/scores  racetrack.example.org/
    bugtracker.compiler.example.net/issue/4410  www.heart-specialist.example/team  socialist-history.test/essays
    oil-spills.example.com/cleanup  caterpillars.example.org/species  www.essex-county.test/libraries  sussex.example/
    adult-education.example.net/evening-courses  alphabets.example.com/greek  www.better-living.test/tips
    timeslots.dentist.example/book  nutcracker-ballet.example.org/cast  firecracker.test/safety  poke-bowls.example/menu
""".split()


def load_seed_examples(spark: SparkSession) -> DataFrame:
    """Return the seed examples as a DataFrame with ``url`` and ``blocked`` columns."""
    urls = [f"https://{address}" for address in BLOCKED_URLS + ALLOWED_URLS]
    return spark.createDataFrame(
        pa.table(
            {
                "url": urls,
                "blocked": [True] * len(BLOCKED_URLS) + [False] * len(ALLOWED_URLS),
            }
        )
    )
